-- uses: text_files, log_records
SELECT file_name[:-5] AS flight_id, file_path AS source_path, newest.modified_at, count(record_no) AS record_count,
    max(elapsed_s) AS max_elapsed_s, avg(speed_cms) AS avg_speed_cms
FROM (
    SELECT file_name, file_path, modified_at FROM text_files
    WHERE is_log AND body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_path DESC) = 1
) newest
LEFT JOIN log_records USING (file_path)
GROUP BY file_name, file_path, newest.modified_at
