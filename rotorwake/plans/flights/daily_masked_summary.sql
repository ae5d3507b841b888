-- uses: samples
SELECT TRY_CAST(ts_iso[:10] AS DATE) AS local_day, variant, count(DISTINCT flight_id) AS flights, count(*) AS samples,
    avg(height_cm) AS avg_height_cm, min(height_cm) AS min_height_cm, max(height_cm) AS max_height_cm,
    avg(speed_cms) AS avg_speed_cms, min(speed_cms) AS min_speed_cms, max(speed_cms) AS max_speed_cms,
    var_samp(angle_yaw_deg) AS yaw_variance_deg2
FROM (SELECT *, unnest(['raw', 'masked']) AS variant FROM samples)
WHERE time_us IS NOT NULL AND isfinite(height_cm) AND isfinite(speed_cms) AND isfinite(angle_yaw_deg)
    AND (variant = 'raw' OR true_height IS NOT NULL)
GROUP BY ALL
