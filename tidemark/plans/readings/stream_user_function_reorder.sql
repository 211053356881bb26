-- Each reading's watermark, and its source's sum in event order over the readings not late.
WITH marked AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 800 AS watermark_ms
    FROM timed_readings
    WHERE source_id IS NOT NULL AND num IS NOT NULL AND event_ms IS NOT NULL
),
judged AS (SELECT *, coalesce(event_ms + 3000 <= watermark_ms, false) AS late FROM marked)
SELECT
    reading_id,
    source_id,
    watermark_ms,
    late,
    CASE WHEN NOT late THEN
        sum(num) OVER (PARTITION BY source_id, late ORDER BY event_ms, reading_id)
    END::BIGINT AS total
FROM judged
