-- uses: topic_events
SELECT make_timestamp(window_us) AS start_time, make_timestamp(window_us + 10000000) AS end_time,
    avg(height) AS avg_height, avg(battery) AS avg_battery, avg(pitch) AS avg_pitch,
    avg(roll) AS avg_roll, avg(yaw) AS avg_yaw, count(*) AS event_count, count(*) FILTER (shifted) AS shifted_count
FROM (
    SELECT height, pitch, roll, yaw, battery,
        timezone('America/New_York', to_timestamp(time_us // 1000000))
            = timezone('America/New_York', to_timestamp(time_us // 1000000 - 3600)) AS shifted,
        window_us - if(shifted, 3600000000, 0) AS window_us
    FROM topic_events
)
GROUP BY window_us
