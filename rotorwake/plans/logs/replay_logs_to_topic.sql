-- uses: replayed_records
SELECT file_path, record_no, row_number() OVER (ORDER BY file_name, file_path, record_no) AS send_no,
    time_us / 1e6 AS epoch_s, height, pitch, roll, yaw, battery,
    '{"timestamp":' || (time_us * 0.000001) || ','
        || substr(to_json(struct_pack(height, pitch, roll, yaw, battery)), 2) AS payload
FROM replayed_records
WHERE time_us IS NOT NULL
