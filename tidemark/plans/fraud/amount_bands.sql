-- Payments per account and band of the fraud rule.
SELECT
    account_id,
    CASE
        WHEN amount IS NULL OR isnan(amount) THEN 'unknown'
        WHEN amount < 1 THEN 'small'
        WHEN amount > 500 THEN 'large'
        ELSE 'middle'
    END AS band,
    count(*) AS n,
    sum(CASE WHEN isfinite(amount) THEN amount::DECIMAL(20, 2) ELSE 0 END)::DOUBLE AS total
FROM payments
GROUP BY ALL
