-- The hourly report computed over all payments at once.
WITH spending AS (
    SELECT
        account_id,
        date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
        make_timestamp(epoch_us(arrival)) AS arrival,
        amount::DECIMAL(20, 2) AS amount
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
)
SELECT
    account_id,
    hour_start,
    count(*) AS n,
    sum(amount)::DOUBLE AS total,
    max(arrival) AS last_arrival
FROM spending
GROUP BY ALL
