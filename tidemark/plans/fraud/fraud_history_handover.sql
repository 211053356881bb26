-- Alerts by the side of the switch time on which their two payments arrived.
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
SELECT
    record_id,
    account_id,
    previous_id AS small_record_id,
    CASE
        WHEN epoch_us(arrival) < epoch_us(TIMESTAMP '2024-01-08') THEN 'history'
        WHEN epoch_us(arrival) - gap_us >= epoch_us(TIMESTAMP '2024-01-08') THEN 'live'
        ELSE 'handover'
    END AS phase
FROM paired
WHERE previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
