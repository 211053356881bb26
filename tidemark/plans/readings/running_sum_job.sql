-- The running sum of each parity in arrival order.
SELECT
    reading_id,
    num % 2 AS parity,
    (sum(num) OVER (PARTITION BY num % 2 ORDER BY arrival, reading_id))::BIGINT AS total
FROM readings
WHERE num IS NOT NULL
