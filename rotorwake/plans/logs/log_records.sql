-- uses: text_files, csv_cells
-- Every record of every log in the 22 log columns.
SELECT file_path, record_no, file_name[:-5] AS flight_id, modified_at,
    any_value(time_us) FILTER (name = 'ts_iso') AS logged_us,
    bool_or(name = 'colors') AND NOT bool_or(name = 'color_front') AS paired,
    regexp_extract(any_value(cell) FILTER (name = 'colors'), '^\[''([^'']*)'', ''([^'']*)''\]$', ['front', 'back'])
        AS pair,
    max(CASE name WHEN 'color_front' THEN 5 WHEN 'rel_x' THEN 4 WHEN 'front_range' THEN 3 WHEN 'colors' THEN 2
        ELSE 1 END) AS schema_version,
    any_value(cell) FILTER (name = 'ts_iso') AS ts_iso,
    any_value(number) FILTER (name = 'elapsed_s') AS elapsed_s,
    any_value(cell) FILTER (name = 'state') AS state,
    any_value(number) FILTER (name = 'battery_percent') AS battery_percent,
    any_value(number) FILTER (name = 'height_cm') AS height_cm,
    any_value(number) FILTER (name = 'bottom_range_cm') AS bottom_range_cm,
    if(bool_or(name = 'front_range_cm'), any_value(number) FILTER (name = 'front_range_cm'),
        any_value(number) FILTER (name = 'front_range')) AS front_range_cm,
    any_value(number) FILTER (name = 'flow_vx_cms') AS flow_vx_cms,
    any_value(number) FILTER (name = 'flow_vy_cms') AS flow_vy_cms,
    any_value(number) FILTER (name = 'speed_cms') AS speed_cms,
    any_value(number) FILTER (name = 'angle_roll_deg') AS angle_roll_deg,
    any_value(number) FILTER (name = 'angle_pitch_deg') AS angle_pitch_deg,
    any_value(number) FILTER (name = 'angle_yaw_deg') AS angle_yaw_deg,
    any_value(number) FILTER (name = 'rel_x') AS rel_x,
    any_value(number) FILTER (name = 'rel_y') AS rel_y,
    any_value(number) FILTER (name = 'rel_z') AS rel_z,
    any_value(number) FILTER (name = 'accel_x') AS accel_x,
    any_value(number) FILTER (name = 'accel_y') AS accel_y,
    any_value(number) FILTER (name = 'accel_z') AS accel_z,
    if(paired, nullif(pair['front'], ''), any_value(cell) FILTER (name = 'color_front')) AS color_front,
    if(paired, nullif(pair['back'], ''), any_value(cell) FILTER (name = 'color_back')) AS color_back,
    any_value(number) FILTER (name = 'temp_c') AS temp_c
FROM csv_cells JOIN text_files USING (file_path, source)
WHERE is_log
GROUP BY file_path, file_name, modified_at, record_no
