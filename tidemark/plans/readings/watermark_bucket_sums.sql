-- Sums per source and the watermark that each reading met.
WITH filed AS (
    SELECT *, floor(max(event_ms) OVER earlier / 800)::BIGINT AS bucket_no
    FROM timed_readings
    WHERE source_id IS NOT NULL AND num IS NOT NULL AND event_ms IS NOT NULL
    WINDOW earlier AS (
        ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    source_id,
    bucket_no,
    count(*) AS n,
    sum(num)::BIGINT AS total,
    count(*) FILTER (WHERE event_ms < bucket_no * 800) AS late_n
FROM filed
GROUP BY ALL
