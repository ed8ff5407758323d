-- uses: usable_visits
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, ts)::INTEGER AS rank_no,
    ts, count(*) AS visit_count
FROM usable_visits
GROUP BY user_id, ts
QUALIFY rank_no <= 10
