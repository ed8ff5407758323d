-- uses: ordered_visits
WITH pairs AS (
    SELECT user_id, previous_category AS from_category, category AS to_category, count(*) AS n
    FROM ordered_visits
    WHERE previous_category IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, from_category, to_category, coalesce(n, 0) AS pair_count,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY user_id, from_category) AS probability
FROM (SELECT DISTINCT user_id, from_category FROM pairs)
JOIN (SELECT DISTINCT user_id, to_category FROM pairs) USING (user_id)
LEFT JOIN pairs USING (user_id, from_category, to_category)
