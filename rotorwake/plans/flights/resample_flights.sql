-- uses: sensor_readings
WITH readings AS (
    SELECT flight_id, sensor, ms, reading, lead(ms) OVER series AS next_ms, lead(reading) OVER series AS next_reading
    FROM sensor_readings
    WHERE valid_reading IS NOT NULL AND (sensor = 'height_cm' OR sensor = 'battery_percent' AND reading <> 0)
    WINDOW series AS (PARTITION BY flight_id, sensor ORDER BY ms)
)
SELECT flight_id, sensor, ms / 1000 AS grid_s, reading, false AS interpolated FROM readings WHERE ms % 500 = 0
UNION ALL
SELECT flight_id, sensor, grid_ms / 1000, reading + (next_reading - reading) * (grid_ms - ms) / (next_ms - ms), true
FROM (SELECT *, unnest(range(ms // 500 * 500 + 500, next_ms, 500)) AS grid_ms FROM readings WHERE next_ms - ms <= 5000)
