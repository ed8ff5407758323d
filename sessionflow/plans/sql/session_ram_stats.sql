-- uses: merged_visits
SELECT user_id, session_id,
    avg(used_mb) AS mean_used_mb, max(used_mb) AS peak_used_mb,
    avg(usage_percent) AS mean_usage_percent, max(usage_percent) AS peak_usage_percent
FROM merged_visits
GROUP BY user_id, session_id
