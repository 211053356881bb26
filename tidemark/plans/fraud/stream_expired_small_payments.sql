-- Small payments whose deadline the clock reached before their account paid again.
WITH followed AS (
    SELECT
        *,
        epoch_us(arrival) + 60000000 AS deadline_us,
        lead(epoch_us(arrival)) OVER account AS next_us,
        max(epoch_us(arrival)) OVER () AS clock_us
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
)
SELECT record_id, account_id, make_timestamp(deadline_us) AS expired_at
FROM followed
WHERE amount < 1 AND deadline_us <= coalesce(next_us, clock_us)
