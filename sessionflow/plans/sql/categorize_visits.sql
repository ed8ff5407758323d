-- uses: parsed_urls
SELECT event_id, user_id, ts, url, v.domain,
    CASE WHEN v.domain IS NOT NULL THEN coalesce(m.category, 'Other') END AS category,
    hour(ts)::INTEGER AS visit_hour, ts::DATE AS visit_date, dayname(ts) AS day_name
FROM parsed_urls v LEFT JOIN domain_map m ON v.domain = m.domain
WHERE ts IS NOT NULL
