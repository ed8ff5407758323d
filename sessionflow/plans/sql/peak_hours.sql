-- uses: hourly_activity
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY mean_visits DESC, visit_hour)::INTEGER
        AS rank_no,
    visit_hour, mean_visits
FROM (SELECT DISTINCT user_id, visit_hour, mean_visits FROM hourly_activity)
QUALIFY rank_no <= 8
