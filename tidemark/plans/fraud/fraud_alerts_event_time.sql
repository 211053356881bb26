-- Small-then-large pairs in event-time order.
WITH paired AS (
    SELECT
        *,
        lag(record_id) OVER account AS previous_id,
        lag(amount) OVER account AS previous_amount,
        epoch_us(ts) - lag(epoch_us(ts)) OVER account AS gap_us
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY ts, record_id)
)
SELECT record_id, account_id, previous_id AS small_record_id, gap_us // 1000 AS gap_ms
FROM paired
WHERE previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
