-- Readings whose four-second window had ended at or below the watermark when they arrived.
SELECT
    reading_id,
    source_id,
    make_timestamp(epoch_us(arrival)) AS arrival,
    num,
    event_ms,
    max(event_ms) OVER earlier - 800 AS watermark_ms
FROM timed_readings
WINDOW earlier AS (ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY floor(event_ms / 4000)::BIGINT * 4000 + 4000 <= watermark_ms
