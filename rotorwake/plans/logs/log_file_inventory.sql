-- uses: text_files
SELECT file_path, CASE WHEN is_log THEN 'log' WHEN is_csv THEN 'other_csv' ELSE 'other' END AS file_kind,
    CASE WHEN is_log THEN file_name[:-5] END AS flight_id,
    CASE WHEN regexp_full_match(file_name, 'flight_\d{8}_\d{6}\.csv')
        THEN try_strptime(file_name[8:22], '%Y%m%d_%H%M%S')::DATE
    END AS flight_date,
    strlen(body) AS size_bytes,
    CASE WHEN is_csv AND body IS NOT NULL THEN record_count END AS record_count,
    CASE WHEN body IS NULL THEN 'unreadable' WHEN NOT is_csv THEN 'ignored' WHEN len(lines) = 0 THEN 'empty'
        WHEN len(lines) = 1 THEN 'header_only' ELSE 'ok' END AS status,
    count(*) OVER (PARTITION BY file_name) AS copies
FROM text_files
WHERE source = 'logs'
