-- uses: samples
SELECT flight_id, discharge_no, count(*) AS samples, min(elapsed_s) AS start_s, max(elapsed_s) AS end_s,
    arg_min(battery_percent, ms) AS start_battery, arg_max(battery_percent, ms) AS end_battery,
    CASE WHEN count(*) > 1 THEN round(-60 * regr_slope(battery_percent, elapsed_s), 6) END AS drain_per_min
FROM (
    SELECT *, 1 + count(*) FILTER (is_new) OVER (PARTITION BY flight_id ORDER BY ms) AS discharge_no
    FROM (
        SELECT *, battery_percent - lag(battery_percent) OVER flight >= 10 OR ms - lag(ms) OVER flight > 60000 AS is_new
        FROM samples
        WHERE state = 'ModeFlight.Flight' AND battery_percent > 0
        WINDOW flight AS (PARTITION BY flight_id ORDER BY ms)
    )
)
GROUP BY flight_id, discharge_no
