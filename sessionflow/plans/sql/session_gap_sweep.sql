-- uses: ordered_visits
WITH numbered AS (
    SELECT gap_minutes, user_id, ts,
        count(*) FILTER (time_diff > gap_minutes * 60)
            OVER (PARTITION BY gap_minutes, user_id ORDER BY visit_no) AS session_no
    FROM (SELECT *, unnest([5, 10, 15, 30, 60]) AS gap_minutes FROM ordered_visits)
), cut AS (
    SELECT gap_minutes, count(*) AS size, date_diff('second', min(ts), max(ts)) / 60 AS minutes
    FROM numbered
    GROUP BY gap_minutes, user_id, session_no
)
SELECT gap_minutes, count(size) AS session_count,
    count(*) FILTER (size = 1) AS single_visit_sessions,
    avg(size) AS mean_visits, avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM (SELECT unnest([5, 10, 15, 30, 60]) AS gap_minutes) LEFT JOIN cut USING (gap_minutes)
GROUP BY gap_minutes
