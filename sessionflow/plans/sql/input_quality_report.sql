-- uses: timed_visits, timed_samples
SELECT source, user_id, count(*) AS row_count, count(*) - count(DISTINCT id) AS repeated_rows,
    count(*) - count(ts) AS bad_time_rows, count(ts) FILTER (missing) AS missing_value_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'visits' AS source, user_id, event_id AS id, ts, url IS NULL AS missing FROM timed_visits
    UNION ALL
    SELECT 'ram_log', user_id, sample_id, ts, used_mb IS NULL FROM timed_samples
)
GROUP BY source, user_id
