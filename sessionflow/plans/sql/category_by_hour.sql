-- uses: categorize_visits
WITH hours AS (
    SELECT *, unnest(range(24))::INTEGER AS visit_hour
    FROM (SELECT DISTINCT user_id, category FROM categorize_visits WHERE category IS NOT NULL)
)
SELECT user_id, category, visit_hour, count(event_id) AS visit_count
FROM hours LEFT JOIN categorize_visits USING (user_id, category, visit_hour)
GROUP BY user_id, category, visit_hour
