-- The ten most frequent tokens of every window, ties by their bytes.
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
SELECT window_start, (row_number() OVER ranking)::INTEGER AS rank_no, token, n
FROM counts
WINDOW ranking AS (PARTITION BY window_start ORDER BY n DESC, encode(token))
QUALIFY rank_no <= 10
