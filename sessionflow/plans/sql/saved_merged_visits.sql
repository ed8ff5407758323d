-- uses: merged_visits
SELECT event_id, user_id, ts, url, title, domain, category, visit_hour, visit_date, day_name,
    time_diff, new_session, session_id, total_mb, used_mb, available_mb, usage_percent
FROM merged_visits JOIN (SELECT DISTINCT event_id, title FROM visits) USING (event_id)
