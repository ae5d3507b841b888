-- uses: replayed_records
SELECT make_timestamp(window_us) AS start_time, make_timestamp(window_us + 10000000) AS end_time,
    avg(height) AS avg_height, avg(battery) AS avg_battery, avg(pitch) AS avg_pitch,
    avg(roll) AS avg_roll, avg(yaw) AS avg_yaw, count(*) AS event_count
FROM (SELECT *, time_us - (time_us % 10000000 + 10000000) % 10000000 AS window_us FROM replayed_records)
WHERE time_us IS NOT NULL
GROUP BY window_us
