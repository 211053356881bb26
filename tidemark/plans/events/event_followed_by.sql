-- Purchases whose user's previous distinct event is a view of the last 24 hours.
WITH distinct_events AS (
    SELECT DISTINCT user_id, ts, event_id, event_type
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT
    user_id,
    ts,
    event_id,
    lag(event_id) OVER journey AS view_event_id,
    lag(ts) OVER journey AS view_ts
FROM distinct_events
WINDOW journey AS (PARTITION BY user_id ORDER BY ts, event_id, encode(event_type) NULLS FIRST)
QUALIFY event_type = 'purchase'
    AND lag(event_type) OVER journey = 'view'
    AND ts < view_ts + INTERVAL 24 HOUR
