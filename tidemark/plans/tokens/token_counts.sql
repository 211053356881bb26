-- Occurrences, first arrival and last arrival of every token.
WITH tokens AS (
    SELECT
        make_timestamp(epoch_us(arrival)) AS arrival,
        unnest(string_split(rtrim(line, ','), ',')) AS token
    FROM text_lines
    WHERE NOT regexp_full_match(line, ',+')
)
SELECT token, count(*) AS n, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM tokens
GROUP BY token
