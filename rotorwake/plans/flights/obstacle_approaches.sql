-- uses: samples
SELECT flight_id, min(elapsed_s) AS start_s, cleared_s, count(*) AS samples, min(front_range_cm) AS min_range_cm,
    first(elapsed_s ORDER BY front_range_cm, ms) AS closest_s
FROM (
    SELECT *,
        last_value(CASE WHEN front_range_cm < 30 THEN true WHEN front_range_cm >= 50 THEN false END IGNORE NULLS)
            OVER flight AS is_near,
        min(elapsed_s) FILTER (front_range_cm >= 50) OVER (PARTITION BY flight_id ORDER BY ms DESC) AS cleared_s
    FROM samples
    WHERE front_range_cm > 0
    WINDOW flight AS (PARTITION BY flight_id ORDER BY ms)
)
WHERE is_near
GROUP BY flight_id, cleared_s
