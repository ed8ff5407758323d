-- The users whose settings name an IANA zone. Most three-letter names are mere abbreviations.
SELECT user_id, time_zone
FROM user_settings
WHERE time_zone IN (SELECT name FROM pg_timezone_names())
    AND time_zone NOT LIKE 'SystemV/%'
    AND (
        length(time_zone) != 3
        OR time_zone IN ('CET', 'EET', 'EST', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'WET')
    )
