-- uses: topic_events
SELECT partition_id, msg_offset, msg_key, make_timestamp(time_us) AS event_time, event_time::DATE AS utc_day,
    height, pitch, roll, yaw, battery
FROM topic_events
