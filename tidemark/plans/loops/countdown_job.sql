-- The countdown of every number in every range, in closed form.
WITH numbers AS (
    SELECT range_id, unnest(generate_series(lo::BIGINT, hi::BIGINT)) AS start_value
    FROM number_ranges
)
SELECT
    range_id,
    start_value,
    least(start_value - 1, 0) AS end_value,
    greatest(start_value, 1) AS step_count
FROM numbers
