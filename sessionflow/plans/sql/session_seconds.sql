-- uses: ordered_visits
SELECT date_diff('second', min(ts), max(ts)) AS seconds
FROM ordered_visits
GROUP BY user_id, session_id
