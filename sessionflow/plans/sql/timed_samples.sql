-- Every memory sample, with nulls for a time that is not real and for figures that are not finite.
SELECT sample_id, user_id,
    CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND ts NOT LIKE '0000%' THEN TRY_CAST(ts AS TIMESTAMP) END AS ts,
    CASE WHEN isfinite(total_mb) THEN total_mb END AS total_mb,
    CASE WHEN isfinite(used_mb) THEN used_mb END AS used_mb,
    CASE WHEN isfinite(available_mb) THEN available_mb END AS available_mb,
    CASE WHEN isfinite(usage_percent) THEN usage_percent END AS usage_percent
FROM ram_log
