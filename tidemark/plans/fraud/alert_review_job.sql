-- Every alert with the first verdict of the 24 hours from its arrival. In a tie, fraud wins.
WITH alerts AS (
    SELECT record_id, account_id, epoch_us(arrival) AS at_us
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
    QUALIFY amount > 500 AND NOT isnan(amount) AND lag(amount) OVER account < 1
        AND epoch_us(arrival) - lag(epoch_us(arrival)) OVER account < 60000000
)
SELECT
    alerts.record_id,
    account_id,
    CASE is_fraud WHEN true THEN 'confirmed' WHEN false THEN 'refuted' ELSE 'overdue' END AS status,
    make_timestamp(epoch_us(reviewed_at)) AS decided_at
FROM alerts
LEFT JOIN fraud_reviews ON fraud_reviews.record_id = alerts.record_id
    AND is_fraud IS NOT NULL
    AND epoch_us(reviewed_at) - at_us BETWEEN 0 AND 86399999999
QUALIFY row_number() OVER (PARTITION BY alerts.record_id ORDER BY reviewed_at, is_fraud DESC) = 1
