-- Sums per 400 ms bucket and the source's next reading of a greater bucket.
WITH filed AS (
    SELECT
        *,
        floor(event_ms / 400)::BIGINT AS bucket_no,
        row_number() OVER (ORDER BY arrival, reading_id) AS place
    FROM timed_readings
    WHERE source_id IS NOT NULL AND num IS NOT NULL AND event_ms IS NOT NULL
),
released AS (
    SELECT
        filed.reading_id,
        filed.source_id,
        filed.bucket_no,
        filed.num,
        arg_min(later.reading_id, later.place) AS released_by
    FROM filed
    JOIN filed AS later
        ON later.source_id = filed.source_id
        AND later.place > filed.place
        AND later.bucket_no > filed.bucket_no
    GROUP BY ALL
)
SELECT source_id, bucket_no, released_by, count(*) AS n, sum(num)::BIGINT AS total
FROM released
GROUP BY ALL
