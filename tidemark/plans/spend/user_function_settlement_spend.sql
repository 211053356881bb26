-- Spend per account and settlement date: the cutoff is 17:00 UTC, and weekends move to Monday.
WITH booked AS (
    SELECT
        account_id,
        amount,
        make_timestamp(epoch_us(ts)) AS made_at,
        made_at::DATE + (hour(made_at) >= 17)::INTEGER AS booked_on
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
)
SELECT
    account_id,
    booked_on + CASE isodow(booked_on) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END AS settlement_date,
    count(*) AS n,
    sum(amount::DECIMAL(20, 2))::DOUBLE AS total
FROM booked
GROUP BY ALL
