-- uses: ordered_visits
SELECT user_id, visit_date, coalesce(category, 'Unknown') AS category, count(*) AS visit_count,
    coalesce(sum(date_diff('second', ts, next_ts)), 0)::BIGINT AS dwell_seconds
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY user_id, session_id ORDER BY visit_no) AS next_ts
    FROM ordered_visits
)
GROUP BY 1, 2, 3
