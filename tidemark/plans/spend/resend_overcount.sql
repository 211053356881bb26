-- Each date's spend, and the part of it that repeats a payment of the hour before.
WITH flagged AS (
    SELECT
        make_timestamp(epoch_us(ts))::DATE AS spend_date,
        amount::DECIMAL(20, 2) AS spent,
        epoch_us(arrival) - lag(epoch_us(arrival)) OVER copies < 3600000000 AS resent
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
    WINDOW copies AS (PARTITION BY account_id, ts, amount ORDER BY arrival, record_id)
)
SELECT
    spend_date,
    count(*) AS n,
    sum(spent)::DOUBLE AS total,
    count(*) FILTER (WHERE resent) AS resent_n,
    sum(CASE WHEN resent THEN spent ELSE 0 END)::DOUBLE AS resent_total
FROM flagged
GROUP BY spend_date
