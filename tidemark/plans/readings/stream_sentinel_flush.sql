-- Sums per 800 ms bucket and the source's next marker.
WITH filed AS (
    SELECT
        *,
        floor(event_ms / 800)::BIGINT AS bucket_no,
        row_number() OVER (ORDER BY arrival, reading_id) AS place
    FROM timed_readings
    WHERE source_id IS NOT NULL AND num IS NOT NULL AND event_ms IS NOT NULL
),
markers AS (SELECT * FROM filed WHERE num IN (9, 10))
SELECT
    filed.source_id,
    markers.reading_id AS released_by,
    filed.bucket_no,
    count(*) AS n,
    sum(filed.num)::BIGINT AS total
FROM filed
ASOF JOIN markers ON markers.source_id = filed.source_id AND filed.place <= markers.place
GROUP BY ALL
