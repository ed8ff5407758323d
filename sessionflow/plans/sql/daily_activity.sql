-- uses: categorize_visits
SELECT user_id, visit_date,
    count(*) FILTER (day_name = 'Monday') AS monday,
    count(*) FILTER (day_name = 'Tuesday') AS tuesday,
    count(*) FILTER (day_name = 'Wednesday') AS wednesday,
    count(*) FILTER (day_name = 'Thursday') AS thursday,
    count(*) FILTER (day_name = 'Friday') AS friday,
    count(*) FILTER (day_name = 'Saturday') AS saturday,
    count(*) FILTER (day_name = 'Sunday') AS sunday
FROM categorize_visits
GROUP BY user_id, visit_date
