-- The accounts with alerts, and their first and last alert.
WITH alerts AS (
    SELECT record_id, account_id, make_timestamp(epoch_us(arrival)) AS alerted_at
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
    QUALIFY amount > 500 AND NOT isnan(amount) AND lag(amount) OVER account < 1
        AND epoch_us(arrival) - lag(epoch_us(arrival)) OVER account < 60000000
)
SELECT
    account_id,
    count(*) AS alerts,
    min(alerted_at) AS first_alerted_at,
    max(alerted_at) AS last_alerted_at,
    last(record_id ORDER BY alerted_at, record_id) AS last_record_id
FROM alerts
GROUP BY account_id
