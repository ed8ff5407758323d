-- uses: ordered_visits, category_transitions
WITH RECURSIVE walk AS (
    SELECT user_id, 0 AS step_no, arg_max(category, visit_no) AS category, 1::DOUBLE AS probability
    FROM ordered_visits
    WHERE category IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT w.user_id, w.step_no + 1, coalesce(t.to_category, w.category),
        sum(w.probability * coalesce(t.probability, 1))
    FROM walk w
    LEFT JOIN category_transitions t ON t.user_id = w.user_id AND t.from_category = w.category
    WHERE w.step_no < 10
    GROUP BY 1, 2, 3
)
SELECT * FROM walk WHERE step_no > 0 AND probability > 0
