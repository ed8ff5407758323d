-- uses: feature_matrix
WITH scores AS (
    SELECT user_id, session_id, feature,
        CASE WHEN stddev_pop(value) OVER alike > 1e-9 * abs(avg(value) OVER alike)
            THEN (value - avg(value) OVER alike) / stddev_pop(value) OVER alike ELSE 0 END AS z
    FROM (
        UNPIVOT feature_matrix ON COLUMNS(* EXCLUDE (user_id, session_id))
        INTO NAME feature VALUE value
    )
    WINDOW alike AS (PARTITION BY feature)
)
SELECT user_id, session_id,
    max(z) FILTER (feature = 'session_duration_minutes') AS z_session_duration_minutes,
    max(z) FILTER (feature = 'page_count') AS z_page_count,
    max(z) FILTER (feature = 'unique_domains') AS z_unique_domains,
    max(z) FILTER (feature = 'unique_categories') AS z_unique_categories,
    max(z) FILTER (feature = 'domain_switches') AS z_domain_switches,
    max(z) FILTER (feature = 'category_switches') AS z_category_switches,
    max(z) FILTER (feature = 'avg_time_per_page_seconds') AS z_avg_time_per_page_seconds,
    max(z) FILTER (feature = 'mean_used_mb') AS z_mean_used_mb,
    max(z) FILTER (feature = 'peak_used_mb') AS z_peak_used_mb,
    max(z) FILTER (feature = 'mean_usage_percent') AS z_mean_usage_percent,
    max(z) FILTER (feature = 'peak_usage_percent') AS z_peak_usage_percent,
    max(z) FILTER (feature = 'session_start_hour') AS z_session_start_hour,
    max(z) FILTER (feature = 'session_start_dayofweek') AS z_session_start_dayofweek
FROM scores
GROUP BY user_id, session_id
