-- The countdown of every counter for at most 1,000 steps, in closed form.
WITH counted AS (
    SELECT *, least(greatest(start_value, 1), 1000) AS step_count
    FROM counters
    WHERE start_value IS NOT NULL
)
SELECT
    counter_id,
    start_value::BIGINT - step_count AS end_value,
    step_count,
    end_value <= 0 AS finished
FROM counted
