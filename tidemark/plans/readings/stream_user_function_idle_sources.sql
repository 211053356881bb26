-- Each source's readings, split at gaps of three seconds or more.
WITH gaps AS (
    SELECT *, epoch_us(arrival) - lag(epoch_us(arrival)) OVER source AS gap_us
    FROM readings
    WHERE source_id IS NOT NULL
    WINDOW source AS (PARTITION BY source_id ORDER BY arrival, reading_id)
),
bursts AS (
    SELECT *, count(*) FILTER (WHERE gap_us >= 3000000) OVER source AS burst_no
    FROM gaps
    WINDOW source AS (PARTITION BY source_id ORDER BY arrival, reading_id)
)
SELECT
    source_id,
    make_timestamp(min(epoch_us(arrival))) AS first_arrival,
    make_timestamp(max(epoch_us(arrival))) AS last_arrival,
    count(*) AS n,
    sum(coalesce(num, 0))::BIGINT AS total
FROM bursts
GROUP BY source_id, burst_no
