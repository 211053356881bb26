-- Each source's 400 ms sums rolled up into minutes.
WITH buckets AS (
    SELECT
        source_id,
        floor(epoch_us(arrival) / 400000)::BIGINT AS bucket_no,
        sum(num)::BIGINT AS bucket_total
    FROM readings
    WHERE source_id IS NOT NULL AND num IS NOT NULL
    GROUP BY ALL
)
SELECT
    source_id,
    date_trunc('minute', make_timestamp(bucket_no * 400000)) AS minute_start,
    count(*) AS bucket_count,
    sum(bucket_total)::BIGINT AS total,
    max(bucket_total) AS peak_total,
    first(bucket_no ORDER BY bucket_total DESC, bucket_no) AS peak_bucket_no
FROM buckets
GROUP BY ALL
