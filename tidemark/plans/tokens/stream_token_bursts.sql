-- Counts of at least five that are at least thrice those of the window before.
WITH tokens AS (
    SELECT
        make_timestamp(epoch_us(arrival)) AS arrival,
        unnest(string_split(rtrim(line, ','), ',')) AS token
    FROM text_lines
    WHERE NOT regexp_full_match(line, ',+')
),
counts AS (
    SELECT time_bucket(INTERVAL 5 SECOND, arrival) AS window_start, token, count(*) AS n
    FROM tokens
    GROUP BY ALL
)
SELECT counts.*, coalesce(previous.n, 0) AS previous_n
FROM counts
LEFT JOIN counts AS previous
    ON previous.token = counts.token
    AND previous.window_start = counts.window_start - INTERVAL 5 SECOND
WHERE counts.n >= 5 AND counts.n >= 3 * previous_n
