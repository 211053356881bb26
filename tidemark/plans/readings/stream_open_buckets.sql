-- Each source's greatest 400 ms bucket.
WITH buckets AS (
    SELECT
        source_id,
        floor(epoch_us(arrival) / 400000)::BIGINT AS bucket_no,
        count(*) AS n,
        sum(num)::BIGINT AS bucket_total
    FROM readings
    WHERE source_id IS NOT NULL AND num IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, bucket_no, n, bucket_total AS total
FROM buckets
QUALIFY bucket_no = max(bucket_no) OVER (PARTITION BY source_id)
