-- Occurrences of every pair of adjacent tokens.
WITH lines AS (
    SELECT string_split(rtrim(line, ','), ',') AS parts
    FROM text_lines
    WHERE NOT regexp_full_match(line, ',+')
),
pairs AS (SELECT unnest(parts[:-2]) AS first_token, unnest(parts[2:]) AS second_token FROM lines)
SELECT first_token, second_token, count(*) AS n
FROM pairs
GROUP BY ALL
