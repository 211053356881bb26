-- Payments that alert by arrival time, by event time, or by both.
WITH as_arrived AS (
    SELECT
        *,
        lag(record_id) OVER account AS previous_id,
        lag(amount) OVER account AS previous_amount,
        epoch_us(arrival) - lag(epoch_us(arrival)) OVER account AS gap_us
    FROM payments
    WHERE account_id IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY arrival, record_id)
),
as_made AS (
    SELECT
        *,
        lag(record_id) OVER account AS previous_id,
        lag(amount) OVER account AS previous_amount,
        epoch_us(ts) - lag(epoch_us(ts)) OVER account AS gap_us
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY ts, record_id)
),
arrival_alerts AS (
    SELECT record_id, account_id FROM as_arrived
    WHERE previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
),
event_alerts AS (
    SELECT record_id, account_id FROM as_made
    WHERE previous_amount < 1 AND amount > 500 AND NOT isnan(amount) AND gap_us < 60000000
)
SELECT
    record_id,
    account_id,
    record_id IN (SELECT record_id FROM arrival_alerts) AS by_arrival,
    record_id IN (SELECT record_id FROM event_alerts) AS by_event_time
FROM (SELECT * FROM arrival_alerts UNION SELECT * FROM event_alerts)
