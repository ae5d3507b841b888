-- uses: samples
SELECT flight_id, count(*) AS points, count(*) FILTER (step_ms > 5000) AS breaks,
    coalesce(sum(step_cm) FILTER (step_ms <= 5000), 0) AS path_cm, arg_max(radius_cm, ms) AS net_cm,
    max(radius_cm) AS max_radius_cm
FROM (
    SELECT flight_id, ms, ms - lag(ms) OVER flight AS step_ms,
        sqrt((rel_x - lag(rel_x) OVER flight) ^ 2 + (rel_y - lag(rel_y) OVER flight) ^ 2
            + (rel_z - lag(rel_z) OVER flight) ^ 2) AS step_cm,
        sqrt((rel_x - first(rel_x) OVER flight) ^ 2 + (rel_y - first(rel_y) OVER flight) ^ 2
            + (rel_z - first(rel_z) OVER flight) ^ 2) AS radius_cm
    FROM samples
    WHERE rel_x IS NOT NULL AND rel_y IS NOT NULL AND rel_z IS NOT NULL
    WINDOW flight AS (PARTITION BY flight_id ORDER BY ms)
)
GROUP BY flight_id
