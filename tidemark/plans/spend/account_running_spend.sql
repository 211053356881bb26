-- Each account's running total in event-time order.
SELECT
    record_id,
    account_id,
    (sum(CASE WHEN isfinite(amount) THEN amount::DECIMAL(20, 2) ELSE 0 END) OVER account)::DOUBLE
        AS running_total
FROM payments
WHERE account_id IS NOT NULL AND ts IS NOT NULL
WINDOW account AS (PARTITION BY account_id ORDER BY ts, record_id)
