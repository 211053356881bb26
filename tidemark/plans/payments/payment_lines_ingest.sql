-- Every distinct line with its status, and its values if it is valid.
WITH fields AS (SELECT DISTINCT line_id, string_split(line, ',') AS field FROM payment_lines),
checked AS (
    SELECT
        *,
        CASE
            WHEN field IS NULL OR len(field) != 3 THEN 'bad_fields'
            WHEN NOT regexp_full_match(field[1], '[0-9]{1,18}') THEN 'bad_account'
            WHEN NOT regexp_full_match(field[2], '[0-9]{1,13}') THEN 'bad_time'
            WHEN NOT regexp_full_match(field[3], '-?[0-9]{1,12}(\.[0-9]{1,2})?') THEN 'bad_amount'
            ELSE 'ok'
        END AS status
    FROM fields
)
SELECT
    line_id,
    status,
    CASE WHEN status = 'ok' THEN field[1]::BIGINT END AS account_id,
    CASE WHEN status = 'ok' THEN make_timestamp(field[2]::BIGINT * 1000) END AS ts,
    CASE WHEN status = 'ok' THEN field[3]::DOUBLE END AS amount
FROM checked
