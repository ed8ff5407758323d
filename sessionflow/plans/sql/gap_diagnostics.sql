-- uses: ordered_visits
SELECT count(time_diff) AS gap_count, avg(time_diff) AS mean_seconds,
    stddev_samp(time_diff) AS std_seconds, min(time_diff) AS min_seconds,
    quantile_cont(time_diff, 0.25) AS q1_seconds, quantile_cont(time_diff, 0.5) AS median_seconds,
    quantile_cont(time_diff, 0.75) AS q3_seconds, max(time_diff) AS max_seconds,
    count(*) FILTER (time_diff = 0) AS zero_gaps, count(*) FILTER (new_session) AS session_starts
FROM ordered_visits
