-- uses: merged_visits
SELECT user_id, count(*) AS events, max(session_id) AS sessions,
    count(DISTINCT category) AS categories, min(ts) AS window_start, max(ts) AS window_end,
    max(used_mb) FILTER (category IS NOT NULL) AS peak_ram_mb
FROM merged_visits
GROUP BY user_id
