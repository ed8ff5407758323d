-- uses: categorize_visits
SELECT category, (row_number() OVER (ORDER BY ts, event_id) - 1)::INTEGER AS category_id,
    ts AS first_ts, event_id AS first_event_id
FROM (
    SELECT * FROM categorize_visits
    WHERE category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY ts, event_id) = 1
)
