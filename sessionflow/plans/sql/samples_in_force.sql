-- One sample per user and second: the one with the greatest id.
-- uses: usable_samples
SELECT * FROM usable_samples
QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY sample_id DESC) = 1
