-- The files of both file tables with their non-empty lines.
SELECT *, regexp_extract(file_path, '[^/]*$') AS file_name, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
    source = 'logs' AND file_name LIKE '%.csv' AS is_csv,
    is_csv AND starts_with(file_name, 'flight_') AS is_log,
    source = 'windows' AND file_name LIKE 'part-%.csv' AS is_data,
    list_filter(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n'), lambda l: l <> '') AS lines,
    greatest(len(lines) - 1, 0) AS record_count
FROM (
    SELECT 'logs' AS source, file_path, make_timestamp(epoch_us(modified_at)) AS modified_at, body FROM log_files
    UNION ALL
    SELECT 'windows', file_path, NULL, body FROM window_files
)
