-- The greatest event time so far, in arrival order over all sources.
SELECT
    reading_id,
    max(event_ms) OVER (ORDER BY arrival, reading_id) AS high_water_ms,
    high_water_ms - event_ms AS lateness_ms
FROM timed_readings
