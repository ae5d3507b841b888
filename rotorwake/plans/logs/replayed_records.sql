-- uses: text_files, csv_cells
-- Every record of every CSV file as an event; `time_us` is null if its time cannot be read.
SELECT file_name, file_path, record_no,
    first(time_us ORDER BY name <> 'timestamp') FILTER (name IN ('timestamp', 'ts_iso')) AS time_us,
    first(number ORDER BY name <> 'height') FILTER (name IN ('height', 'height_cm')) AS height,
    first(number ORDER BY name <> 'pitch') FILTER (name IN ('pitch', 'angle_pitch_deg')) AS pitch,
    first(number ORDER BY name <> 'roll') FILTER (name IN ('roll', 'angle_roll_deg')) AS roll,
    first(number ORDER BY name <> 'yaw') FILTER (name IN ('yaw', 'angle_yaw_deg')) AS yaw,
    first(number ORDER BY name <> 'battery') FILTER (name IN ('battery', 'battery_percent')) AS battery
FROM csv_cells JOIN text_files USING (file_path, source)
WHERE is_csv
GROUP BY file_name, file_path, record_no
