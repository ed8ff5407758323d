-- uses: usable_visits
WITH days AS (
    SELECT user_id, day_no, window_start + to_days(day_no) AS day_start
    FROM (
        SELECT *, unnest(range(window_days))::INTEGER AS day_no
        FROM user_settings
        WHERE window_start IS NOT NULL
    )
)
SELECT d.user_id, day_no, day_start, count(event_id) AS visit_count
FROM days d LEFT JOIN usable_visits v ON v.user_id = d.user_id AND v.ts::DATE = day_start::DATE
GROUP BY d.user_id, day_no, day_start
