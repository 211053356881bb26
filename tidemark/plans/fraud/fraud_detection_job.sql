-- Large payments that arrived directly, and under a minute, after a small one.
WITH paired AS (
    SELECT
        *,
        lag(record_id) OVER account AS previous_id,
        lag(amount) OVER account AS previous_amount,
        epoch_us(arrival) - lag(epoch_us(arrival)) OVER account AS gap_us
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
)
SELECT record_id, account_id, make_timestamp(epoch_us(arrival)) AS alerted_at
FROM paired
WHERE previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
