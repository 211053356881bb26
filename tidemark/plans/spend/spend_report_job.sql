-- Total spend per account and UTC hour.
SELECT
    account_id,
    date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
    sum(amount::DECIMAL(20, 2))::DOUBLE AS total
FROM payments
WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
GROUP BY ALL
