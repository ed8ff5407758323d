-- uses: categorize_visits
SELECT domain, count(*) AS visit_count, count(DISTINCT user_id) AS user_count,
    min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) / (SELECT count(*) FROM categorize_visits) AS visit_share
FROM categorize_visits
WHERE domain != '' AND domain NOT IN (SELECT domain FROM domain_map)
GROUP BY domain
