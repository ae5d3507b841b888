-- uses: topic_events
SELECT width_s, make_timestamp(start_s * 1000000) AS start_time,
    make_timestamp((start_s + width_s) * 1000000) AS end_time,
    avg(height) AS avg_height, avg(battery) AS avg_battery, avg(pitch) AS avg_pitch,
    avg(roll) AS avg_roll, avg(yaw) AS avg_yaw, count(*) AS event_count, count(DISTINCT window_us) AS active_windows
FROM (SELECT *, time_us // 1000000 // width_s * width_s AS start_s
    FROM (SELECT *, unnest([60, 3600, 86400]) AS width_s FROM topic_events))
GROUP BY width_s, start_s
