-- uses: sensor_readings
SELECT flight_id, sensor, min(ms) / 1000 AS start_s, max(ms) / 1000 AS end_s, count(*) AS samples, stuck_value
FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id, sensor ORDER BY ms)
        - row_number() OVER (PARTITION BY flight_id, sensor, stuck_value ORDER BY ms) AS run
    FROM (SELECT *, if(state = 'ModeFlight.Flight', valid_reading, NULL) AS stuck_value FROM sensor_readings)
    WHERE sensor IN ('height_cm', 'flow_vx_cms', 'flow_vy_cms', 'rel_z', 'accel_z')
)
WHERE stuck_value IS NOT NULL
GROUP BY flight_id, sensor, stuck_value, run
HAVING count(*) >= 10
