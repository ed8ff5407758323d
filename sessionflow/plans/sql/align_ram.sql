-- uses: merged_visits
SELECT event_id, user_id, ts, sample_id, sample_ts, total_mb, used_mb, available_mb, usage_percent
FROM merged_visits
