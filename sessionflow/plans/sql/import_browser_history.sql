-- uses: user_zones
WITH instants AS (
    SELECT *, last_visit_time // 1000000 - 11644473600 AS seconds,
        CASE WHEN last_visit_time >= 0 AND seconds < epoch(DATE '9999-01-01')
            THEN to_timestamp(seconds) END AS instant
    FROM browser_urls LEFT JOIN user_zones USING (user_id)
)
SELECT row_id, user_id,
    strftime(
        timezone(if(seconds < 0, 'UTC', coalesce(time_zone, 'UTC')), instant), '%Y-%m-%d %H:%M:%S'
    ) AS ts,
    url, title
FROM instants
