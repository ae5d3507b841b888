-- uses: topic_events
SELECT make_timestamp(window_us) AS start_time, make_timestamp(window_us + 10000000) AS end_time,
    avg(height) AS avg_height, avg(battery) AS avg_battery, avg(pitch) AS avg_pitch,
    avg(roll) AS avg_roll, avg(yaw) AS avg_yaw, if(bool_or(timely), 'updated', 'inserted') AS outcome,
    count(*) FILTER (timely) AS timely_count, count(*) FILTER (NOT timely) AS added_count
FROM (SELECT *, abs(delay_us) <= 60000000 AS timely FROM topic_events)
GROUP BY window_us
HAVING added_count > 0
