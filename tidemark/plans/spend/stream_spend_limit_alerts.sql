-- The first payment of a day that takes its account's sum above 2000.
WITH dated AS (
    SELECT *, make_timestamp(epoch_us(arrival))::DATE AS spend_date
    FROM payments
    WHERE account_id IS NOT NULL AND isfinite(amount)
),
summed AS (
    SELECT *, sum(amount::DECIMAL(20, 2)) OVER account_day AS spent
    FROM dated
    WINDOW account_day AS (PARTITION BY account_id, spend_date ORDER BY arrival, record_id)
)
SELECT account_id, spend_date, record_id, spent::DOUBLE AS running_total
FROM summed
WHERE spent > 2000
QUALIFY row_number() OVER (PARTITION BY account_id, spend_date ORDER BY arrival, record_id) = 1
