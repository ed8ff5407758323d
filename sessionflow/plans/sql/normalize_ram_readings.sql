SELECT reading_id, user_id, date_trunc('second', read_at) AS ts,
    round_even(total_bytes / 1048576 * 100, 0) / 100 AS total_mb,
    round_even(used_bytes / 1048576 * 100, 0) / 100 AS used_mb,
    round_even(available_bytes / 1048576 * 100, 0) / 100 AS available_mb,
    usage_percent
FROM ram_readings
