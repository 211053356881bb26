-- Occurrences of every token per five seconds of arrival.
WITH tokens AS (
    SELECT
        make_timestamp(epoch_us(arrival)) AS arrival,
        unnest(string_split(rtrim(line, ','), ',')) AS token
    FROM text_lines
    WHERE NOT regexp_full_match(line, ',+')
)
SELECT time_bucket(INTERVAL 5 SECOND, arrival) AS window_start, token, count(*) AS n
FROM tokens
GROUP BY ALL
