-- Each payment with its account's payments of the minute and of the hour up to it.
WITH recent AS (
    SELECT
        own.record_id,
        own.account_id,
        epoch_us(own.arrival) - epoch_us(other.arrival) < 60000000 AS in_minute,
        if(isfinite(other.amount), round(other.amount * 100), 0)::BIGINT AS cents
    FROM payments AS own
    JOIN payments AS other ON other.account_id = own.account_id
        AND (other.arrival, other.record_id) <= (own.arrival, own.record_id)
        AND epoch_us(own.arrival) - epoch_us(other.arrival) < 3600000000
)
SELECT
    record_id,
    account_id,
    count(*) FILTER (in_minute) AS minute_n,
    sum(cents) FILTER (in_minute) / 100 AS minute_total,
    count(*) AS hour_n,
    sum(cents) / 100 AS hour_total
FROM recent
GROUP BY record_id, account_id
