-- uses: inspected_messages
SELECT partition_id, msg_offset, msg_key, make_timestamp(record_us) AS record_time, reason, value_bytes
FROM inspected_messages
WHERE reason IS NOT NULL
