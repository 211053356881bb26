-- Payments with no equal payment in the hour before them.
SELECT
    record_id,
    account_id,
    make_timestamp(epoch_us(ts)) AS ts,
    make_timestamp(epoch_us(arrival)) AS arrival,
    amount
FROM payments
WHERE NOT EXISTS (
    SELECT 1
    FROM payments AS earlier
    WHERE earlier.account_id = payments.account_id
        AND earlier.ts = payments.ts
        AND earlier.amount = payments.amount
        AND NOT isnan(earlier.amount)
        AND (earlier.arrival, earlier.record_id) < (payments.arrival, payments.record_id)
        AND epoch_us(payments.arrival) - epoch_us(earlier.arrival) < 3600000000
)
