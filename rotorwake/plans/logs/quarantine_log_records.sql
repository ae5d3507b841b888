-- uses: csv_lines, log_records
SELECT r.file_path, r.record_no,
    CASE WHEN l.line = header.line THEN 'repeated_header'
        WHEN len(l.cells) <> len(header.cells) THEN 'cell_count'
        WHEN logged_us IS NULL THEN 'bad_time'
        WHEN elapsed_s IS NULL THEN 'bad_elapsed'
        WHEN height_cm IS NULL OR speed_cms IS NULL OR angle_yaw_deg IS NULL THEN 'missing_measure'
        WHEN r.record_no > min(r.record_no) OVER (PARTITION BY r.file_path, l.line) THEN 'repeated_record'
    END AS reason,
    l.line AS raw_line
FROM log_records r
JOIN csv_lines l ON l.source = 'logs' AND l.file_path = r.file_path AND l.record_no = r.record_no
JOIN csv_lines header ON header.source = 'logs' AND header.file_path = r.file_path AND header.record_no = 0
QUALIFY reason IS NOT NULL
