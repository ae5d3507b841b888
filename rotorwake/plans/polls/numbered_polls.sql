-- The polls in run order, with missing readings as null and with flow, speed and the landing test.
SELECT *, coalesce(flow_velocity_x, flow_x, 0) AS vx, coalesce(flow_velocity_y, flow_y, 0) AS vy,
    sqrt(vx * vx + vy * vy) AS speed, coalesce(height <= 5 AND speed <= 5, false) AS landed,
    epoch_us(polled_at) AS time_us,
    row_number() OVER run AS row_no, monotonic_s - first(monotonic_s) OVER run AS elapsed
FROM (
    SELECT * REPLACE (
        if(isfinite(battery), battery, NULL) AS battery,
        if(isfinite(height), height, NULL) AS height,
        if(isfinite(bottom_range), bottom_range, NULL) AS bottom_range,
        if(isfinite(front_range), front_range, NULL) AS front_range,
        if(isfinite(flow_velocity_x), flow_velocity_x, NULL) AS flow_velocity_x,
        if(isfinite(flow_velocity_y), flow_velocity_y, NULL) AS flow_velocity_y,
        if(isfinite(flow_x), flow_x, NULL) AS flow_x,
        if(isfinite(flow_y), flow_y, NULL) AS flow_y,
        if(isfinite(angle_x), angle_x, NULL) AS angle_x,
        if(isfinite(angle_y), angle_y, NULL) AS angle_y,
        if(isfinite(angle_z), angle_z, NULL) AS angle_z,
        if(isfinite(pos_x), pos_x, NULL) AS pos_x,
        if(isfinite(pos_y), pos_y, NULL) AS pos_y,
        if(isfinite(pos_z), pos_z, NULL) AS pos_z,
        if(isfinite(accel_x), accel_x, NULL) AS accel_x,
        if(isfinite(accel_y), accel_y, NULL) AS accel_y,
        if(isfinite(accel_z), accel_z, NULL) AS accel_z,
        if(isfinite(temperature), temperature, NULL) AS temperature
    )
    FROM sensor_polls
)
WINDOW run AS (PARTITION BY run_id ORDER BY monotonic_s, poll_id)
