-- uses: timed_samples
SELECT * FROM timed_samples WHERE ts IS NOT NULL
