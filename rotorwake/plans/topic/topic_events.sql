-- uses: inspected_messages
-- The events, with their time and 10-second window in epoch microseconds.
SELECT *, floor(epoch_s)::BIGINT * 1000000 + round((epoch_s - floor(epoch_s)) * 1e6)::BIGINT AS time_us,
    time_us // 10000000 * 10000000 AS window_us, record_us - time_us AS delay_us
FROM (SELECT * REPLACE (if(reason IS NULL, epoch_s, NULL) AS epoch_s) FROM inspected_messages)
WHERE reason IS NULL
