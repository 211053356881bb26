-- The gaps of five seconds or more between consecutive arrivals.
WITH arrivals AS (SELECT epoch_us(arrival) AS at_us FROM text_lines),
gaps AS (SELECT lag(at_us) OVER (ORDER BY at_us) AS before_us, at_us FROM arrivals)
SELECT
    make_timestamp(before_us) AS silent_from,
    make_timestamp(at_us) AS silent_until,
    (at_us - before_us) / 1e6 AS seconds
FROM gaps
WHERE at_us - before_us >= 5000000
