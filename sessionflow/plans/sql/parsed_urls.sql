-- uses: timed_visits
SELECT event_id, user_id, ts, title,
    lower(scheme) || rest AS url,
    CASE WHEN contains(authority, '[') = contains(authority, ']')
        THEN replace(authority, 'www.', '') END AS domain
FROM (
    SELECT *,
        regexp_extract(regexp_replace(url, '^[\x00-\x20]+|[\t\r\n]', '', 'g'), '^[^?#]*')
            AS address,
        regexp_extract(address, '^[A-Za-z][A-Za-z0-9+.-]*:') AS scheme,
        substr(address, length(scheme) + 1) AS rest,
        regexp_extract(rest, '^//([^/]*)', 1) AS authority
    FROM timed_visits
)
