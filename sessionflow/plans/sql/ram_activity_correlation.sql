-- uses: session_features
WITH names AS (
    SELECT * FROM (
        SELECT unnest([
            'session_duration_minutes', 'page_count', 'unique_domains', 'unique_categories',
            'domain_switches', 'category_switches', 'avg_time_per_page_seconds'
        ]) AS activity_feature
    ), unnest(['mean_used_mb', 'peak_used_mb', 'mean_usage_percent', 'peak_usage_percent'])
        AS ram (ram_feature)
), known AS (
    UNPIVOT session_features
    ON COLUMNS(
        * EXCLUDE (user_id, session_id, session_start, session_end, primary_category)
    )::DOUBLE
    INTO NAME feature VALUE value
), pairs AS (
    SELECT a.feature AS activity_feature, r.feature AS ram_feature, a.value AS x, r.value AS y
    FROM known a JOIN known r USING (user_id, session_id)
)
SELECT activity_feature, ram_feature, count(x) AS session_count,
    CASE WHEN stddev_pop(x) > 1e-9 * abs(avg(x)) AND stddev_pop(y) > 1e-9 * abs(avg(y))
        THEN corr(x, y) END AS correlation
FROM names LEFT JOIN pairs USING (activity_feature, ram_feature)
GROUP BY activity_feature, ram_feature
