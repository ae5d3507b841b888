-- uses: text_files, csv_cells
-- The records of the data files with a readable start, numbered within their window in file order.
SELECT folder, file_path, source, record_no, time_us AS start_us,
    row_number() OVER (PARTITION BY folder, time_us ORDER BY file_name, record_no) AS copy_no
FROM csv_cells JOIN text_files USING (file_path, source)
WHERE is_data AND name = 'start_time' AND time_us IS NOT NULL
