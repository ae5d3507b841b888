-- uses: text_files, csv_lines
SELECT line AS header_line, len(cells)::INTEGER AS column_count, count(*) AS file_count,
    sum(record_count)::BIGINT AS record_count, min(file_name) AS first_file, max(file_name) AS last_file,
    coalesce(array_to_string(list_filter(log_columns, lambda c: c NOT IN cells), ','), '') AS absent_columns,
    coalesce(array_to_string(list_filter(cells, lambda c: c <> '' AND c NOT IN log_columns), ','), '')
        AS extra_columns
FROM (
    SELECT *, [
        'ts_iso', 'elapsed_s', 'state', 'battery_percent', 'height_cm', 'bottom_range_cm', 'front_range_cm',
        'flow_vx_cms', 'flow_vy_cms', 'speed_cms', 'angle_roll_deg', 'angle_pitch_deg', 'angle_yaw_deg',
        'rel_x', 'rel_y', 'rel_z', 'accel_x', 'accel_y', 'accel_z', 'color_front', 'color_back', 'temp_c'
    ] AS log_columns
    FROM csv_lines JOIN text_files USING (file_path, source)
    WHERE is_csv AND record_no = 0
)
GROUP BY line, cells, log_columns
