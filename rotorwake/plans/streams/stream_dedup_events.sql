-- uses: topic_events
SELECT msg_key, make_timestamp(time_us) AS event_time, height, pitch, roll, yaw, battery
FROM topic_events
WHERE msg_key IS NOT NULL AND abs(delay_us) <= 600000000
QUALIFY row_number() OVER (PARTITION BY msg_key, time_us ORDER BY record_us, partition_id, msg_offset) = 1
