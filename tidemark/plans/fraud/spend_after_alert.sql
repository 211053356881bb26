-- Each alert joined to its account's payments of the following hour.
WITH paired AS (
    SELECT
        *,
        lag(record_id) OVER account AS previous_id,
        lag(amount) OVER account AS previous_amount,
        epoch_us(arrival) - lag(epoch_us(arrival)) OVER account AS gap_us
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
),
alerts AS (
    SELECT * FROM paired
    WHERE previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
)
SELECT
    alerts.record_id,
    alerts.account_id,
    count(later.record_id) AS later_n,
    sum(CASE WHEN isfinite(later.amount) THEN later.amount::DECIMAL(20, 2) ELSE 0 END)::DOUBLE
        AS later_total
FROM alerts
LEFT JOIN payments AS later
    ON later.account_id = alerts.account_id
    AND (later.arrival, later.record_id) > (alerts.arrival, alerts.record_id)
    AND epoch_us(later.arrival) - epoch_us(alerts.arrival) < 3600000000
GROUP BY ALL
