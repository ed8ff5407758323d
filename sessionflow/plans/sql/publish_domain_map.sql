SELECT category, list(domain ORDER BY domain) AS domains, count(*) AS domain_count
FROM domain_map
GROUP BY category
