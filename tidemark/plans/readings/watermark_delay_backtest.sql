-- What each candidate delay would have lost.
WITH marked AS (
    SELECT
        *,
        floor(event_ms / 4000)::BIGINT * 4000 AS window_start_ms,
        max(event_ms) OVER earlier AS mark
    FROM timed_readings
    WHERE event_ms IS NOT NULL
    WINDOW earlier AS (
        ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
delays AS (SELECT unnest([0, 400, 800, 3000, 60000, 600000])::BIGINT AS delay_ms)
SELECT
    delay_ms,
    (SELECT count(*) FROM marked) AS n,
    (SELECT count(*) FROM marked WHERE mark - event_ms > delay_ms) AS behind,
    (SELECT count(*) FROM marked WHERE mark - window_start_ms - 4000 >= delay_ms) AS dropped,
    (
        SELECT count(DISTINCT window_start_ms)
        FROM marked
        WHERE mark - window_start_ms - 4000 >= delay_ms
    ) AS windows_hit
FROM delays
