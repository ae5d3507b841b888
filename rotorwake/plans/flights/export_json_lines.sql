-- uses: samples
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY ms) AS row_no, elapsed_s,
    to_json(struct_pack(
        ts_iso, elapsed_s, state, battery_percent, height_cm, bottom_range_cm, front_range_cm, flow_vx_cms,
        flow_vy_cms, speed_cms, angle_roll_deg, angle_pitch_deg, angle_yaw_deg, rel_x, rel_y, rel_z,
        accel_x, accel_y, accel_z, color_front, color_back, temp_c
    ))::VARCHAR AS json_line
FROM samples
