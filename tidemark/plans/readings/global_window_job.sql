-- Count and sum per four seconds of event time.
SELECT
    floor(event_ms / 4000)::BIGINT * 4000 AS window_start_ms,
    count(*) AS n,
    sum(coalesce(num, 0))::BIGINT AS total
FROM timed_readings
WHERE event_ms IS NOT NULL
GROUP BY ALL
