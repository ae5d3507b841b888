-- uses: numbered_polls
SELECT poll_id, run_id,
    strftime(first(local_time) OVER (PARTITION BY run_id ORDER BY row_no), 'flight_%Y%m%d_%H%M%S') AS flight_id,
    strftime(local_time, '%Y-%m-%dT%H:%M:%S') || if(utc_offset_min < 0, '-', '+')
        || printf('%02d:%02d', abs(utc_offset_min) // 60, abs(utc_offset_min) % 60) AS ts_iso,
    round(elapsed, 3) AS elapsed_s, flight_state AS state, battery AS battery_percent, height AS height_cm,
    bottom_range AS bottom_range_cm, front_range AS front_range_cm,
    round(vx, 3) AS flow_vx_cms, round(vy, 3) AS flow_vy_cms, round(speed, 3) AS speed_cms,
    angle_x AS angle_roll_deg, angle_y AS angle_pitch_deg, angle_z AS angle_yaw_deg,
    pos_x AS rel_x, pos_y AS rel_y, pos_z AS rel_z, accel_x, accel_y, accel_z,
    front_color AS color_front, back_color AS color_back, temperature AS temp_c
FROM (SELECT *, make_timestamp(time_us + utc_offset_min * 60000000::BIGINT) AS local_time FROM numbered_polls)
