-- uses: log_records
SELECT avg(height_cm) AS avg_height_cm, min(height_cm) AS min_height_cm, max(height_cm) AS max_height_cm,
    avg(speed_cms) AS avg_speed_cms, min(speed_cms) AS min_speed_cms, max(speed_cms) AS max_speed_cms,
    var_samp(angle_yaw_deg) AS yaw_variance_deg2
FROM log_records
WHERE isfinite(height_cm) AND isfinite(speed_cms) AND isfinite(angle_yaw_deg)
