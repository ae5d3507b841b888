-- Every message with its numeric fields and, unless it is an event, the reason why not.
WITH objects AS (
    SELECT *, try(decode(msg_value)) AS text,
        CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
    FROM topic_messages
), entries AS (
    SELECT partition_id, msg_offset, key, type,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(value AS DOUBLE))
            THEN TRY_CAST(value AS DOUBLE)
        END AS number
    FROM objects, json_each(object)
    QUALIFY id = max(id) OVER (PARTITION BY partition_id, msg_offset, key)
), fields AS (
    SELECT partition_id, msg_offset, bool_or(key = 'timestamp' AND type <> 'NULL') AS has_timestamp,
        any_value(number) FILTER (key = 'timestamp') AS epoch_s,
        any_value(number) FILTER (key = 'height') AS height,
        any_value(number) FILTER (key = 'pitch') AS pitch,
        any_value(number) FILTER (key = 'roll') AS roll,
        any_value(number) FILTER (key = 'yaw') AS yaw,
        any_value(number) FILTER (key = 'battery') AS battery
    FROM entries GROUP BY ALL
)
SELECT partition_id, msg_offset, msg_key, epoch_us(record_time) AS record_us,
    coalesce(octet_length(msg_value), 0) AS value_bytes, epoch_s, height, pitch, roll, yaw, battery,
    CASE WHEN value_bytes = 0 THEN 'empty' WHEN object IS NULL THEN 'malformed'
        WHEN has_timestamp IS NOT TRUE THEN 'no_timestamp' WHEN epoch_s IS NULL THEN 'bad_timestamp'
        WHEN epoch_s < 0 OR epoch_s >= 4e9 THEN 'out_of_range'
    END AS reason
FROM objects LEFT JOIN fields USING (partition_id, msg_offset)
