-- Categorized visits with their place, their predecessor and their session.
-- uses: categorize_visits
SELECT *, count(*) FILTER (new_session) OVER (PARTITION BY user_id ORDER BY visit_no) AS session_id
FROM (
    SELECT *,
        row_number() OVER in_order AS visit_no,
        lag(domain) OVER in_order AS previous_domain,
        lag(category) OVER in_order AS previous_category,
        epoch(ts) - epoch(lag(ts) OVER in_order) AS time_diff,
        coalesce(time_diff > 900, true) AS new_session
    FROM categorize_visits
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id)
)
