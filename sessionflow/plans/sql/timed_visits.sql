-- Every visit, with a null time where the text is no real time.
SELECT * REPLACE (CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    AND ts NOT LIKE '0000%' THEN TRY_CAST(ts AS TIMESTAMP) END AS ts)
FROM visits
