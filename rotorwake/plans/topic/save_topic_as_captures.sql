-- uses: topic_events
SELECT msg_key, make_timestamp(time_us)::DATE AS utc_day,
    row_number() OVER (PARTITION BY msg_key, utc_day ORDER BY time_us, record_us, partition_id, msg_offset)
        AS record_no,
    strftime(make_timestamp(time_us), '%Y-%m-%d %H:%M:%S.%f') AS time_text, height, pitch, roll, yaw, battery
FROM topic_events
