-- What followed each small payment before its deadline.
WITH followed AS (
    SELECT
        *,
        epoch_us(arrival) + 60000000 AS deadline_us,
        lead(record_id) OVER account AS next_id,
        lead(amount) OVER account AS next_amount,
        lead(epoch_us(arrival)) OVER account AS next_us,
        max(epoch_us(arrival)) OVER () AS clock_us
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
)
SELECT
    record_id,
    account_id,
    CASE
        WHEN next_us < deadline_us AND next_amount > 500 AND NOT isnan(next_amount) THEN 'alerted'
        WHEN next_us < deadline_us AND next_amount < 1 THEN 'rearmed'
        WHEN next_us < deadline_us THEN 'cleared'
        WHEN deadline_us <= clock_us THEN 'expired'
        ELSE 'pending'
    END AS outcome,
    CASE WHEN next_us < deadline_us THEN next_id END AS next_record_id
FROM followed
WHERE amount < 1
