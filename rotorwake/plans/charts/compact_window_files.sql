-- uses: csv_cells, window_records
SELECT * EXCLUDE (copy_no), count(*) OVER same_window AS copies,
    count(DISTINCT [avg_height, avg_battery, avg_pitch, avg_roll, avg_yaw]) OVER same_window > 1 AS conflicting
FROM (
    SELECT folder, make_timestamp(start_us) AS start_time,
        make_timestamp(any_value(time_us) FILTER (name = 'end_time')) AS end_time,
        any_value(number) FILTER (name = 'avg_height') AS avg_height,
        any_value(number) FILTER (name = 'avg_battery') AS avg_battery,
        any_value(number) FILTER (name = 'avg_pitch') AS avg_pitch,
        any_value(number) FILTER (name = 'avg_roll') AS avg_roll,
        any_value(number) FILTER (name = 'avg_yaw') AS avg_yaw,
        file_path AS source_path, copy_no
    FROM window_records JOIN csv_cells USING (file_path, source, record_no)
    GROUP BY folder, start_us, file_path, copy_no
)
WINDOW same_window AS (PARTITION BY folder, start_time)
QUALIFY copy_no = 1
