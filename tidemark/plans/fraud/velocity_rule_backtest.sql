-- The verdicts on the payments that each limit on payments per minute or hour would flag.
WITH spans(span, us) AS (VALUES ('minute', 60000000), ('hour', 3600000000)),
limits(min_payments) AS (VALUES (2), (3), (5), (10), (20)),
judged AS (
    SELECT record_id, account_id, arrival, coalesce(
        amount > 500 AND NOT isnan(amount) AND lag(amount) OVER account < 1
            AND epoch_us(arrival) - lag(epoch_us(arrival)) OVER account < 60000000,
        false
    ) AS alerted
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
),
counted AS (
    SELECT own.record_id, own.alerted, span, count(*) AS n
    FROM judged AS own
    JOIN judged AS other ON other.account_id = own.account_id
        AND (other.arrival, other.record_id) <= (own.arrival, own.record_id)
    JOIN spans ON epoch_us(own.arrival) - epoch_us(other.arrival) < us
    GROUP BY ALL
),
labels AS (SELECT record_id, bool_or(is_fraud) AS is_fraud FROM fraud_reviews GROUP BY record_id)
SELECT
    span,
    min_payments,
    count(*) AS flagged,
    count(*) FILTER (is_fraud) AS confirmed,
    count(*) FILTER (NOT is_fraud) AS refuted,
    count(*) FILTER (is_fraud AND NOT alerted) AS new_frauds
FROM counted LEFT JOIN labels USING (record_id) JOIN limits ON n >= min_payments
GROUP BY span, min_payments
