-- uses: timed_visits
SELECT * FROM timed_visits WHERE ts IS NOT NULL
