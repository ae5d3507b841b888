-- uses: sent_polls
SELECT metric, axis_label, chart_title, start_time, metric_value
FROM (
    SELECT make_timestamp(time_us - (time_us % 10000000 + 10000000) % 10000000) AS start_time,
        avg(height) AS avg_height, avg(battery) AS avg_battery, avg(pitch) AS avg_pitch,
        avg(roll) AS avg_roll, avg(yaw) AS avg_yaw
    FROM sent_polls GROUP BY ALL
) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (avg_height, avg_battery, avg_pitch, avg_roll, avg_yaw))
JOIN metric_labels USING (metric)
