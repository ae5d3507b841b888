-- uses: samples
SELECT * REPLACE (coalesce(used_samples, 0) AS used_samples)
FROM (SELECT flight_id, count(*) AS samples FROM samples GROUP BY flight_id)
LEFT JOIN (
    SELECT flight_id, count(*) AS used_samples,
        avg(height_cm) AS avg_height_cm, min(height_cm) AS min_height_cm, max(height_cm) AS max_height_cm,
        avg(speed_cms) AS avg_speed_cms, min(speed_cms) AS min_speed_cms, max(speed_cms) AS max_speed_cms,
        var_samp(angle_yaw_deg) AS yaw_variance_deg2
    FROM samples
    WHERE isfinite(height_cm) AND isfinite(speed_cms) AND isfinite(angle_yaw_deg)
    GROUP BY flight_id
) USING (flight_id)
