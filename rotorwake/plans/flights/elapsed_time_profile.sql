-- uses: samples
SELECT bucket_s, count(*) AS flights, avg(height) AS avg_height_cm, stddev_samp(height) AS sd_height_cm,
    avg(battery) AS avg_battery
FROM (
    SELECT flight_id, floor(elapsed_s / 10)::BIGINT * 10 AS bucket_s, avg(true_height) AS height,
        avg(battery_percent) FILTER (battery_percent > 0) AS battery
    FROM samples GROUP BY ALL
)
GROUP BY bucket_s
