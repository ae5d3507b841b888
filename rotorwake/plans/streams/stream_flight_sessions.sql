-- uses: topic_events
SELECT msg_key, make_timestamp(min(time_us)) AS first_time, make_timestamp(max(time_us)) AS last_time,
    count(*) AS event_count, max(height) FILTER (height NOT IN (-100, 999.9)) AS max_height,
    min(battery) FILTER (battery > 0) AS min_battery
FROM (
    SELECT *, count(*) FILTER (pause_us > 30000000) OVER (PARTITION BY msg_key ORDER BY time_us) AS session_no
    FROM (SELECT *, time_us - lag(time_us) OVER (PARTITION BY msg_key ORDER BY time_us) AS pause_us
        FROM topic_events WHERE msg_key IS NOT NULL)
)
GROUP BY msg_key, session_no
