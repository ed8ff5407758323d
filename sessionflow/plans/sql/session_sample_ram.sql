-- uses: session_features, usable_samples
SELECT f.user_id, session_id, count(used_mb) AS sample_count, avg(used_mb) AS sample_mean_mb,
    max(used_mb) AS sample_peak_mb, peak_used_mb AS visit_peak_mb,
    coalesce(max(used_mb) > peak_used_mb, false) AS hidden_spike
FROM session_features f
LEFT JOIN usable_samples s ON s.user_id = f.user_id AND ts BETWEEN session_start AND session_end
GROUP BY f.user_id, session_id, peak_used_mb
