-- uses: categorize_visits
WITH hours AS (
    SELECT *, unnest(range(24))::INTEGER AS visit_hour
    FROM (SELECT DISTINCT user_id, visit_date FROM categorize_visits)
)
SELECT user_id, visit_date, visit_hour, count(event_id) AS visit_count,
    avg(count(event_id)) OVER (PARTITION BY user_id, visit_hour) AS mean_visits
FROM hours LEFT JOIN categorize_visits USING (user_id, visit_date, visit_hour)
GROUP BY user_id, visit_date, visit_hour
