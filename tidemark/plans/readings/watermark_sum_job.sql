-- Sums per parity, watermark and next marker. Without a marker, the greatest bucket stays held.
WITH filed AS (
    SELECT
        *,
        num % 2 AS parity,
        floor(max(event_ms) OVER earlier / 800)::BIGINT AS bucket_no,
        row_number() OVER (ORDER BY arrival, reading_id) AS place
    FROM timed_readings
    WHERE num IS NOT NULL AND event_ms IS NOT NULL
    WINDOW earlier AS (
        ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
markers AS (SELECT * FROM filed WHERE num IN (9, 10)),
sums AS (
    SELECT
        filed.parity,
        filed.bucket_no,
        markers.reading_id AS released_by,
        sum(filed.num)::BIGINT AS total
    FROM filed
    ASOF LEFT JOIN markers ON markers.parity = filed.parity AND filed.place <= markers.place
    GROUP BY ALL
)
SELECT *
FROM sums
QUALIFY released_by IS NOT NULL
    OR row_number() OVER (PARTITION BY parity, released_by ORDER BY bucket_no DESC NULLS LAST) > 1
