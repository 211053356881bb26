-- Count and sum per window, of the readings that came before the watermark passed its end.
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
)
SELECT window_start_ms, count(*) AS n, sum(coalesce(num, 0))::BIGINT AS total
FROM marked
WHERE mark IS NULL OR window_start_ms + 4000 > mark - 800
GROUP BY ALL
