-- Spend and alerts per account and hour, over the valid rows of both feeds that are no resends.
WITH valid AS (
    SELECT 0 AS feed, record_id AS id, epoch_us(arrival) AS at_us, account_id, epoch_us(ts) AS ts_us, amount
    FROM payments
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND isfinite(amount)
    UNION
    SELECT
        1,
        line_id,
        epoch_us(arrival),
        TRY_CAST(split_part(line, ',', 1) AS BIGINT),
        TRY_CAST(split_part(line, ',', 2) AS BIGINT) * 1000,
        TRY_CAST(split_part(line, ',', 3) AS DOUBLE)
    FROM payment_lines
    WHERE regexp_full_match(line, '[0-9]{1,18},[0-9]{1,13},-?[0-9]{1,12}(\.[0-9]{1,2})?')
),
kept AS (
    SELECT *, round(amount * 100)::BIGINT AS cents
    FROM valid
    QUALIFY (at_us - lag(at_us) OVER (
        PARTITION BY account_id, ts_us, round(amount * 100)::BIGINT ORDER BY at_us, feed, id
    ) < 3600000000) IS NOT TRUE
),
judged AS (
    SELECT *, amount > 500 AND lag(amount) OVER account < 1
        AND at_us - lag(at_us) OVER account < 60000000 AS alerting
    FROM kept
    WINDOW account AS (PARTITION BY account_id ORDER BY at_us, feed, id)
)
SELECT
    account_id,
    date_trunc('hour', make_timestamp(ts_us)) AS hour_start,
    count(*) AS n,
    sum(cents) / 100 AS total,
    count(*) FILTER (alerting) AS alerts
FROM judged
GROUP BY account_id, hour_start
