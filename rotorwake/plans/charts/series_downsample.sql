-- uses: window_metric_series
SELECT folder, metric, start_time, metric_value,
    row_number() OVER (same_hour ORDER BY start_time) = 1 AS is_first,
    row_number() OVER (same_hour ORDER BY start_time DESC) = 1 AS is_last,
    row_number() OVER (same_hour ORDER BY metric_value, start_time) = 1 AS is_lowest,
    row_number() OVER (same_hour ORDER BY metric_value DESC, start_time) = 1 AS is_highest
FROM window_metric_series
WHERE metric_value IS NOT NULL
WINDOW same_hour AS (PARTITION BY folder, metric, date_trunc('hour', start_time))
QUALIFY is_first OR is_last OR is_lowest OR is_highest
