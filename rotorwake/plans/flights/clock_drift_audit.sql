-- uses: samples
SELECT flight_id, count(*) - count(time_us) AS untimed,
    make_timestamp(arg_min(time_us, ms)) AS first_time, make_timestamp(arg_max(time_us, ms)) AS last_time,
    (arg_max(skew_ms, ms) - arg_min(skew_ms, ms)) / 1000 AS drift_s,
    count(*) FILTER (abs(skew_ms - skew_before) > 2000) AS clock_jumps,
    count(DISTINCT replace(utc_offset, '-00:00', '+00:00')) FILTER (time_us IS NOT NULL) AS utc_offsets
FROM (
    SELECT *, lag(skew_ms IGNORE NULLS) OVER (PARTITION BY flight_id ORDER BY ms) AS skew_before,
        coalesce(nullif(regexp_extract(ts_iso, '[+-]\d\d:\d\d$'), ''), '+00:00') AS utc_offset
    FROM (SELECT *, round(time_us / 1000) - ms AS skew_ms FROM samples)
)
GROUP BY flight_id
