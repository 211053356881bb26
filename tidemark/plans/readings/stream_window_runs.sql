-- Size, lower median and longest rising run of the readings that met their window still open.
WITH punctual AS (
    SELECT *, floor(event_ms / 4000)::BIGINT * 4000 AS window_start_ms
    FROM timed_readings
    WHERE num IS NOT NULL AND event_ms IS NOT NULL
    QUALIFY window_start_ms + 4000 > max(event_ms) OVER (ORDER BY arrival, reading_id) - 800
),
compared AS (
    SELECT *, lag(num) OVER (PARTITION BY window_start_ms ORDER BY event_ms, reading_id) AS previous
    FROM punctual
),
runs AS (
    SELECT
        *,
        count(*) FILTER (WHERE num <= previous)
            OVER (PARTITION BY window_start_ms ORDER BY event_ms, reading_id) AS run_no
    FROM compared
),
measured AS (SELECT *, count(*) OVER (PARTITION BY window_start_ms, run_no) AS length FROM runs)
SELECT
    window_start_ms,
    count(*) AS n,
    list(num ORDER BY num)[(count(*) + 1) // 2] AS median_num,
    max(length) AS longest_rise
FROM measured
GROUP BY window_start_ms
