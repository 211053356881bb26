-- Pays off every balance one instalment per recursion step.
WITH RECURSIVE balances AS (
    SELECT counter_id, start_value::BIGINT AS balance, 0 AS steps
    FROM counters
    WHERE start_value IS NOT NULL
    UNION ALL
    SELECT counter_id, balance + floor(balance / 100)::BIGINT - 20, steps + 1
    FROM balances
    WHERE steps = 0 OR (balance > 0 AND steps < 120)
)
SELECT
    counter_id,
    arg_max(balance, steps) AS end_value,
    max(steps) AS step_count,
    end_value <= 0 AS finished
FROM balances
GROUP BY counter_id
