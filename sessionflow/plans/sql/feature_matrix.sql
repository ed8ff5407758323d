-- uses: session_features
SELECT user_id, session_id,
    coalesce(session_duration_minutes, 0)::DOUBLE AS session_duration_minutes,
    coalesce(page_count, 0)::DOUBLE AS page_count,
    coalesce(unique_domains, 0)::DOUBLE AS unique_domains,
    coalesce(unique_categories, 0)::DOUBLE AS unique_categories,
    coalesce(domain_switches, 0)::DOUBLE AS domain_switches,
    coalesce(category_switches, 0)::DOUBLE AS category_switches,
    coalesce(avg_time_per_page_seconds, 0)::DOUBLE AS avg_time_per_page_seconds,
    coalesce(mean_used_mb, 0)::DOUBLE AS mean_used_mb,
    coalesce(peak_used_mb, 0)::DOUBLE AS peak_used_mb,
    coalesce(mean_usage_percent, 0)::DOUBLE AS mean_usage_percent,
    coalesce(peak_usage_percent, 0)::DOUBLE AS peak_usage_percent,
    coalesce(session_start_hour, 0)::DOUBLE AS session_start_hour,
    coalesce(session_start_dayofweek, 0)::DOUBLE AS session_start_dayofweek
FROM session_features
