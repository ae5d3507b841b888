-- uses: sent_polls
SELECT poll_id, run_id, row_no AS send_no, time_us / 1e6 AS epoch_s, height, pitch, roll, yaw, battery,
    '{"timestamp":' || (time_us * 0.000001) || ','
        || substr(to_json(struct_pack(height, pitch, roll, yaw, battery)), 2) AS payload
FROM sent_polls
