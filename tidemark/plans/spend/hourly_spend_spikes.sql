-- Hours above five times the mean of the account's earlier hours.
WITH hourly AS (
    SELECT
        account_id,
        date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
        sum(amount::DECIMAL(20, 2)) AS spent
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        row_number() OVER account - 1 AS earlier_hours,
        sum(spent) OVER account - spent AS spent_earlier
    FROM hourly
    WINDOW account AS (PARTITION BY account_id ORDER BY hour_start)
)
SELECT
    account_id,
    hour_start,
    spent::DOUBLE AS total,
    earlier_hours,
    (spent_earlier * 100)::DOUBLE / earlier_hours / 100 AS baseline
FROM compared
WHERE earlier_hours >= 5 AND spent_earlier > 0 AND spent * earlier_hours > 5 * spent_earlier
