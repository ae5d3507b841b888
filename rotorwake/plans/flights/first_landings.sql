-- uses: samples
-- For each flight that has one, the first sample that has been low and still for 3 s, and since when.
SELECT flight_id, min(since_ms) AS since_ms, min(ms) AS trigger_ms
FROM (
    SELECT *, min(ms) OVER (PARTITION BY flight_id, stretch) AS since_ms
    FROM (
        SELECT flight_id, ms, coalesce(height_cm <= 5 AND speed_cms <= 5, false) AS landed,
            count(*) FILTER (NOT landed) OVER (PARTITION BY flight_id ORDER BY ms) AS stretch
        FROM samples
    )
    WHERE landed
)
WHERE ms - since_ms >= 3000
GROUP BY flight_id
