-- uses: ordered_visits
SELECT event_id, user_id, ts, time_diff, new_session, session_id FROM ordered_visits
