-- uses: user_zones
WITH split AS (
    SELECT *,
        regexp_extract(
            iso_text,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d{1,6})?)?'
                || '(Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['day', 'clock', 'seconds', 'zone', 'sign', 'hours', 'minutes']
        ) AS part
    FROM event_times LEFT JOIN user_zones USING (user_id)
), parsed AS (
    SELECT *,
        CASE WHEN part.day >= '0001' THEN TRY_CAST(
            part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                || coalesce(nullif(part.seconds, ''), ':00') AS TIMESTAMP
        ) END AS shown,
        if(
            part.zone = 'Z', 0,
            TRY_CAST(part.sign || part.hours AS INTEGER) * 60
                + TRY_CAST(part.sign || part.minutes AS INTEGER)
        ) AS ahead,
        CASE
            WHEN abs(ahead) <= 18 * 60 THEN shown - to_minutes(ahead)
            WHEN iso_text IS NULL AND abs(epoch_seconds) < 1e12 THEN make_timestamp(
                floor(epoch_seconds)::BIGINT * 1000000
                    + round_even((epoch_seconds - floor(epoch_seconds)) * 1e6, 0)::BIGINT
            )
        END AS utc
    FROM split
), placed AS (
    SELECT mark_id, user_id,
        CASE
            WHEN year(utc) BETWEEN 1970 AND 9998
                THEN timezone(coalesce(time_zone, 'UTC'), timezone('UTC', utc))
            WHEN coalesce(part.zone, '') = '' THEN shown
        END AS local_ts
    FROM parsed
)
SELECT *, date_trunc('minute', local_ts) AS minute_ts, hour(local_ts)::INTEGER AS local_hour,
    epoch_us(local_ts) / 1e6 AS wall_epoch
FROM placed
