-- What each arrival date adds to a report row, and the total of the row after it.
WITH spending AS (
    SELECT
        account_id,
        date_trunc('hour', make_timestamp(epoch_us(ts))) AS hour_start,
        make_timestamp(epoch_us(arrival)) AS arrival,
        amount::DECIMAL(20, 2) AS amount
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
),
runs AS (
    SELECT arrival::DATE AS run_date, account_id, hour_start, sum(amount) AS spent
    FROM spending
    GROUP BY ALL
)
SELECT
    run_date,
    account_id,
    hour_start,
    CASE WHEN row_number() OVER report_row = 1 THEN 'insert' ELSE 'update' END AS change_type,
    spent::DOUBLE AS added,
    (sum(spent) OVER report_row)::DOUBLE AS total
FROM runs
WINDOW report_row AS (PARTITION BY account_id, hour_start ORDER BY run_date)
