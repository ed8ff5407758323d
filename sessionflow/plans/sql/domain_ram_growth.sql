-- uses: merged_visits, samples_in_force
SELECT domain, count(*) AS measured_visits,
    avg(s.used_mb - v.used_mb) AS mean_growth_mb, max(s.used_mb - v.used_mb) AS max_growth_mb
FROM merged_visits v ASOF LEFT JOIN samples_in_force s ON v.user_id = s.user_id AND v.ts < s.ts
WHERE domain IS NOT NULL AND s.used_mb - v.used_mb IS NOT NULL
    AND date_diff('second', sample_ts, v.ts) <= 60 AND date_diff('second', v.ts, s.ts) <= 60
GROUP BY domain
