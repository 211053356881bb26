-- Alerts and verdicts for every variant of the rule.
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
labels AS (SELECT record_id, max(is_fraud) AS is_fraud FROM fraud_reviews GROUP BY record_id),
candidates AS (
    SELECT * FROM paired LEFT JOIN labels USING (record_id) WHERE NOT isnan(amount)
),
smalls AS (SELECT unnest([1, 2, 5]) AS small_below),
larges AS (SELECT *, unnest([100, 250, 500, 1000]) AS large_above FROM smalls),
variants AS (SELECT *, unnest([30, 60, 300, 3600]) AS within_seconds FROM larges)
SELECT
    small_below,
    large_above,
    within_seconds,
    count(record_id) AS alerts,
    count(DISTINCT account_id) AS accounts,
    count(*) FILTER (WHERE is_fraud) AS confirmed,
    count(*) FILTER (WHERE NOT is_fraud) AS refuted
FROM variants
LEFT JOIN candidates
    ON previous_amount < small_below
    AND amount > large_above
    AND gap_us < within_seconds::BIGINT * 1000000
GROUP BY ALL
