-- Small-then-large pairs among the distinct valid lines.
WITH valid AS (
    SELECT DISTINCT
        line_id,
        arrival,
        TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS account_id,
        TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS amount
    FROM payment_lines
    WHERE regexp_full_match(line, '[0-9]{1,18},[0-9]{1,13},-?[0-9]{1,12}(\.[0-9]{1,2})?')
)
SELECT line_id, account_id, amount, lag(line_id) OVER account AS small_line_id
FROM valid
WINDOW account AS (PARTITION BY account_id ORDER BY arrival, line_id)
QUALIFY amount > 500
    AND lag(amount) OVER account < 1
    AND epoch_us(arrival) - lag(epoch_us(arrival)) OVER account < 60000000
