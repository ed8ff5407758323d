-- uses: usable_visits, usable_samples
WITH numbered AS (
    SELECT row_number() OVER in_order AS visit_no, event_id, ts,
        epoch(ts) - epoch(lag(ts) OVER in_order) AS time_diff
    FROM usable_visits
    WINDOW in_order AS (ORDER BY ts, event_id)
), latest AS (
    SELECT * FROM usable_samples
    QUALIFY row_number() OVER (PARTITION BY ts ORDER BY sample_id DESC) = 1
)
SELECT v.*,
    count(*) FILTER (time_diff IS NULL OR time_diff > 900) OVER (ORDER BY visit_no) AS session_id,
    s.sample_id, s.used_mb
FROM numbered v ASOF LEFT JOIN latest s ON v.ts >= s.ts
