-- Each sample once, with missing readings as null, its times as integers and its height without sentinels.
SELECT * REPLACE (
        if(isfinite(battery_percent), battery_percent, NULL) AS battery_percent,
        if(isfinite(height_cm), height_cm, NULL) AS height_cm,
        if(isfinite(bottom_range_cm), bottom_range_cm, NULL) AS bottom_range_cm,
        if(isfinite(front_range_cm), front_range_cm, NULL) AS front_range_cm,
        if(isfinite(flow_vx_cms), flow_vx_cms, NULL) AS flow_vx_cms,
        if(isfinite(flow_vy_cms), flow_vy_cms, NULL) AS flow_vy_cms,
        if(isfinite(speed_cms), speed_cms, NULL) AS speed_cms,
        if(isfinite(angle_roll_deg), angle_roll_deg, NULL) AS angle_roll_deg,
        if(isfinite(angle_pitch_deg), angle_pitch_deg, NULL) AS angle_pitch_deg,
        if(isfinite(angle_yaw_deg), angle_yaw_deg, NULL) AS angle_yaw_deg,
        if(isfinite(rel_x), rel_x, NULL) AS rel_x,
        if(isfinite(rel_y), rel_y, NULL) AS rel_y,
        if(isfinite(rel_z), rel_z, NULL) AS rel_z,
        if(isfinite(accel_x), accel_x, NULL) AS accel_x,
        if(isfinite(accel_y), accel_y, NULL) AS accel_y,
        if(isfinite(accel_z), accel_z, NULL) AS accel_z,
        if(isfinite(temp_c), temp_c, NULL) AS temp_c
    ),
    round(elapsed_s * 1000)::BIGINT AS ms,
    CASE WHEN isfinite(height_cm) AND height_cm NOT IN (-100, 999.9) THEN height_cm END AS true_height,
    CASE WHEN regexp_full_match(ts_iso, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
        AND ts_iso NOT LIKE '0000%'
        THEN epoch_us(TRY_CAST(ts_iso || if(regexp_matches(ts_iso, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ))
    END AS time_us
FROM (SELECT DISTINCT * FROM flight_samples)
