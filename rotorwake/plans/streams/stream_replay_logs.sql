-- uses: text_files, replayed_records
SELECT file_path, row_number() OVER by_name AS file_no, count(time_us) AS sent_count,
    count(record_no) - count(time_us) AS skipped_count, (sum(count(time_us)) OVER by_name)::BIGINT AS total_sent,
    make_timestamp(min(time_us)) AS first_time, make_timestamp(max(time_us)) AS last_time
FROM text_files LEFT JOIN replayed_records USING (file_name, file_path)
WHERE is_csv
GROUP BY file_name, file_path
WINDOW by_name AS (ORDER BY file_name, file_path)
