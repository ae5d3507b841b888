-- uses: inspected_messages
SELECT partition_id, count(*) AS message_count, count(*) FILTER (reason IS NULL) AS event_count,
    count(*) FILTER (msg_key IS NULL) AS keyless_count, sum(value_bytes)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS offset_holes,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets, make_timestamp(max(record_us)) AS last_record_time
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS step
    FROM inspected_messages)
GROUP BY partition_id
