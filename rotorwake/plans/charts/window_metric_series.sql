-- uses: text_files, csv_columns, csv_cells, window_records
SELECT folder, metric, axis_label, chart_title, make_timestamp(start_us) AS start_time, number AS metric_value
FROM window_records
JOIN (SELECT DISTINCT folder, name FROM csv_columns JOIN text_files USING (file_path, source) WHERE is_data)
    USING (folder)
JOIN metric_labels ON metric = name
LEFT JOIN csv_cells USING (file_path, source, record_no, name)
WHERE copy_no = 1
