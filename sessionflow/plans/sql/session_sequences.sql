-- uses: ordered_visits
SELECT user_id, session_id, list(category ORDER BY visit_no) AS categories
FROM ordered_visits
GROUP BY user_id, session_id
