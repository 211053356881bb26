-- The report rows and payments that arrive only after each wait past the end of their hour.
WITH waited AS (
    SELECT
        account_id,
        date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
        epoch_us(arrival) - epoch_us(hour_start + INTERVAL 1 HOUR) AS overdue_us,
        unnest([0, 60, 600, 3600, 21600, 86400]) AS wait_seconds
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
),
judged AS (SELECT *, overdue_us >= wait_seconds::BIGINT * 1000000 AS missed FROM waited)
SELECT
    wait_seconds,
    count(DISTINCT (account_id, hour_start)) AS report_rows,
    count(DISTINCT (account_id, hour_start)) FILTER (WHERE missed) AS restated_rows,
    count(*) FILTER (WHERE missed) AS missed_payments
FROM judged
GROUP BY wait_seconds
