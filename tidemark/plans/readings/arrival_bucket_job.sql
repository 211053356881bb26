-- Each parity's 400 ms sums, with the first reading of its next bucket.
WITH buckets AS (
    SELECT
        num % 2 AS parity,
        floor(epoch_us(arrival) / 400000)::BIGINT AS bucket_no,
        sum(num)::BIGINT AS total,
        first(reading_id ORDER BY arrival, reading_id) AS first_id
    FROM readings
    WHERE num IS NOT NULL
    GROUP BY ALL
)
SELECT
    parity,
    bucket_no,
    total,
    lead(first_id) OVER (PARTITION BY parity ORDER BY bucket_no) AS released_by
FROM buckets
QUALIFY released_by IS NOT NULL
