-- uses: merged_visits
SELECT category,
    row_number() OVER (ORDER BY max(used_mb) DESC NULLS LAST, category)::INTEGER AS rank_no,
    round_even(round(avg(used_mb) * 100, 7), 0) / 100 AS mean_used_mb,
    round_even(round(max(used_mb) * 100, 7), 0) / 100 AS peak_used_mb,
    round_even(round(avg(usage_percent) * 100, 7), 0) / 100 AS mean_usage_percent,
    round_even(round(max(usage_percent) * 100, 7), 0) / 100 AS peak_usage_percent
FROM merged_visits
WHERE category IS NOT NULL
GROUP BY category
