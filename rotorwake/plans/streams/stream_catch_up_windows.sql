-- uses: topic_events
SELECT msg_key, make_timestamp(window_us) AS start_time, make_timestamp(window_us + 10000000) AS end_time,
    avg(height) AS avg_height, avg(battery) AS avg_battery, avg(pitch) AS avg_pitch,
    avg(roll) AS avg_roll, avg(yaw) AS avg_yaw, count(*) AS event_count
FROM topic_events
WHERE msg_key IS NOT NULL
GROUP BY msg_key, window_us
