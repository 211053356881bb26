-- All hours of an account's active days, with the running total of the day.
WITH hourly AS (
    SELECT
        account_id,
        date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
        sum(amount::DECIMAL(20, 2)) AS spent
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
),
days AS (SELECT DISTINCT account_id, hour_start::DATE::TIMESTAMP AS midnight FROM hourly),
hours AS (
    SELECT *, unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
    FROM days
)
SELECT
    account_id,
    hour_start,
    coalesce(spent, 0)::DOUBLE AS total,
    (sum(coalesce(spent, 0)) OVER account_day)::DOUBLE AS day_total_so_far
FROM hours
LEFT JOIN hourly USING (account_id, hour_start)
WINDOW account_day AS (PARTITION BY account_id, midnight ORDER BY hour_start)
