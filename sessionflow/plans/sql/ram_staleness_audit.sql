-- uses: merged_visits
SELECT category, count(*) AS visit_count, count(age) AS matched_visits,
    count(*) FILTER (age <= 60) AS fresh_visits,
    avg(age) AS mean_age_seconds, max(age) AS max_age_seconds,
    avg(used_mb) FILTER (age <= 60) AS fresh_mean_used_mb,
    max(used_mb) FILTER (age <= 60) AS fresh_peak_used_mb
FROM (SELECT *, epoch(ts) - epoch(sample_ts) AS age FROM merged_visits)
WHERE category IS NOT NULL
GROUP BY category
