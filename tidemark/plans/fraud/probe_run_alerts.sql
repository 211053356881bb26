-- Alerts that end a run of at least two small payments.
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
runs AS (
    SELECT
        *,
        count(*) FILTER (WHERE (previous_amount < 1 AND gap_us < 60000000) IS NOT TRUE)
            OVER (PARTITION BY account_id ORDER BY arrival, record_id) AS run_no
    FROM paired
)
SELECT
    record_id,
    account_id,
    row_number() OVER run - 1 AS probes,
    first_value(record_id) OVER run AS first_probe_id
FROM runs
WINDOW run AS (PARTITION BY account_id, run_no ORDER BY arrival, record_id)
QUALIFY probes >= 2
    AND previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
