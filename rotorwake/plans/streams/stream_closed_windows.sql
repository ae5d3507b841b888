-- uses: topic_events
SELECT make_timestamp(window_us) AS start_time, make_timestamp(window_us + 10000000) AS end_time,
    avg(height) AS avg_height, avg(battery) AS avg_battery, avg(pitch) AS avg_pitch,
    avg(roll) AS avg_roll, avg(yaw) AS avg_yaw, count(*) AS event_count
FROM (SELECT *, max(time_us) OVER () AS newest_us FROM topic_events WHERE abs(delay_us) <= 60000000)
WHERE window_us + 10000000 <= newest_us - 120000000
GROUP BY window_us
