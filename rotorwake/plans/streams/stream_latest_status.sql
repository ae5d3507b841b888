-- uses: topic_events
SELECT msg_key, make_timestamp(max(time_us)) AS event_time,
    last(height ORDER BY place) AS height, last(pitch ORDER BY place) AS pitch,
    last(roll ORDER BY place) AS roll, last(yaw ORDER BY place) AS yaw,
    last(battery ORDER BY place) FILTER (battery IS NOT NULL) AS battery,
    make_timestamp(max(time_us) FILTER (battery IS NOT NULL)) AS battery_time, count(*) AS event_count
FROM (SELECT *, row_number() OVER (ORDER BY time_us, record_us, partition_id, msg_offset) AS place FROM topic_events)
WHERE msg_key IS NOT NULL
GROUP BY msg_key
