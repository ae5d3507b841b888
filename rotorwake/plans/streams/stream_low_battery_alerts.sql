-- uses: topic_events
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY record_us, partition_id, msg_offset) AS alert_no,
    partition_id, msg_offset, make_timestamp(time_us) AS event_time, battery
FROM (
    SELECT * FROM topic_events
    WHERE msg_key IS NOT NULL AND (battery > 0 AND battery <= 20 OR battery >= 50)
    QUALIFY battery <= 20
        AND lag(battery, 1, 100) OVER (PARTITION BY msg_key ORDER BY record_us, partition_id, msg_offset) >= 50
)
