-- uses: window_metric_series
SELECT folder, metric, row_number() OVER line AS segment_no, first_time, last_time, points,
    breaks - lag(breaks, 1, 0) OVER line AS breaks_before
FROM (
    SELECT folder, metric, breaks, min(start_time) AS first_time, max(start_time) AS last_time, count(*) AS points
    FROM (
        SELECT *,
            count(*) FILTER (metric_value IS NULL) OVER (PARTITION BY folder, metric ORDER BY start_time) AS breaks
        FROM window_metric_series
    )
    WHERE metric_value IS NOT NULL
    GROUP BY ALL
)
WINDOW line AS (PARTITION BY folder, metric ORDER BY breaks)
