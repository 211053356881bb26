-- Every token of every line, with its position.
WITH lines AS (
    SELECT line_id, string_split(rtrim(line, ','), ',') AS parts
    FROM text_lines
    WHERE NOT regexp_full_match(line, ',+')
)
SELECT line_id, generate_subscripts(parts, 1)::INTEGER AS token_no, unnest(parts) AS token
FROM lines
