-- Each account's totals, and the deadline of its last payment if that was small.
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
    account_id,
    count(*) AS n,
    sum(CASE WHEN isfinite(amount) THEN amount::DECIMAL(20, 2) ELSE 0 END)::DOUBLE AS total,
    count(*) FILTER (
        WHERE previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
    ) AS alerts,
    make_timestamp(max(epoch_us(arrival))) AS last_arrival,
    CASE
        WHEN last(amount ORDER BY arrival, record_id) < 1
        THEN make_timestamp(max(epoch_us(arrival)) + 60000000)
    END AS armed_until
FROM paired
GROUP BY account_id
