-- uses: categorize_visits
SELECT domain, category, count(*) AS event_count,
    row_number() OVER (ORDER BY count(*) DESC, domain) AS rank_no
FROM categorize_visits WHERE domain IS NOT NULL GROUP BY domain, category
