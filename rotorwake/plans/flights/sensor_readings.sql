-- uses: samples
-- One row per sample and sensor.
SELECT flight_id, ms, state, time_us, sensor, reading,
    coalesce(sensor IN ('height_cm', 'bottom_range_cm', 'front_range_cm') AND reading IN (-100, 999.9), false)
        AS is_sentinel,
    if(is_sentinel, NULL, reading) AS valid_reading
FROM samples UNPIVOT INCLUDE NULLS (reading FOR sensor IN (
    battery_percent, height_cm, bottom_range_cm, front_range_cm, flow_vx_cms, flow_vy_cms, speed_cms,
    angle_roll_deg, angle_pitch_deg, angle_yaw_deg, rel_x, rel_y, rel_z, accel_x, accel_y, accel_z, temp_c
))
