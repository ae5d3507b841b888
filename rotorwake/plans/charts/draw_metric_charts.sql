-- uses: window_metric_series
SELECT folder, metric, count(metric_value) AS point_count,
    min(start_time) FILTER (metric_value IS NOT NULL) AS first_time,
    max(start_time) FILTER (metric_value IS NOT NULL) AS last_time,
    min(metric_value) AS min_value, max(metric_value) AS max_value,
    regexp_extract(folder, '[\w-]{0,80}$') || '_' || md5(folder) || '/' || url_encode(metric) || '.svg' AS chart_path
FROM window_metric_series
GROUP BY folder, metric
