-- uses: text_files, csv_columns
SELECT folder, file_count, data_files, empty_files, record_count,
    coalesce(array_to_string(names, ','), '') AS columns_present,
    (SELECT coalesce(string_agg(metric, ',' ORDER BY metric), '') FROM metric_labels
        WHERE list_contains(names, metric) IS NOT TRUE) AS absent_metrics,
    CASE WHEN data_files = 0 THEN 'no_data_files' WHEN list_contains(names, 'start_time') THEN 'ok'
        ELSE 'no_start_time' END AS status
FROM (
    SELECT folder, count(*) AS file_count, count(*) FILTER (is_data) AS data_files,
        count(*) FILTER (is_data AND record_count = 0) AS empty_files,
        sum(if(is_data, record_count, 0))::BIGINT AS record_count
    FROM text_files WHERE source = 'windows' GROUP BY folder
)
LEFT JOIN (
    SELECT folder, list(DISTINCT name ORDER BY name) AS names
    FROM csv_columns JOIN text_files USING (file_path, source) WHERE is_data GROUP BY folder
) USING (folder)
