-- Every event counted under its user's next purchase.
WITH kept AS (
    SELECT *, dense_rank() OVER (ORDER BY ts, event_id) AS place
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
purchases AS (SELECT DISTINCT user_id, ts, event_id, place FROM kept WHERE event_type = 'purchase')
SELECT
    purchases.user_id,
    purchases.ts,
    purchases.event_id,
    count(*) AS n,
    sum(CASE WHEN isfinite(kept.value) THEN kept.value ELSE 0 END) AS total,
    min(kept.ts) AS first_ts
FROM kept
ASOF JOIN purchases ON purchases.user_id = kept.user_id AND kept.place <= purchases.place
GROUP BY ALL
