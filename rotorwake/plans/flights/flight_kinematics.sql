-- uses: samples
SELECT flight_id, elapsed_s, climb_cms, turn / turn_s AS turn_rate_dps,
    CASE WHEN angle_yaw_deg IS NOT NULL
        THEN first_value(angle_yaw_deg IGNORE NULLS) OVER flight + coalesce(sum(turn) OVER flight, 0)
    END AS unwrapped_yaw_deg
FROM (
    SELECT *,
        (true_height - lag(true_height IGNORE NULLS) OVER track)
            / ((ms - lag(if(true_height IS NULL, NULL, ms) IGNORE NULLS) OVER track) / 1000) AS climb_cms,
        angle_yaw_deg - lag(angle_yaw_deg IGNORE NULLS) OVER track AS change,
        change - 360 * floor((change + 180) / 360) AS turn,
        (ms - lag(if(angle_yaw_deg IS NULL, NULL, ms) IGNORE NULLS) OVER track) / 1000 AS turn_s
    FROM samples
    WINDOW track AS (PARTITION BY flight_id ORDER BY ms)
)
WINDOW flight AS (PARTITION BY flight_id ORDER BY ms)
