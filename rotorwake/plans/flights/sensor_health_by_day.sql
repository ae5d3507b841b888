-- uses: sensor_readings
SELECT make_timestamp(time_us)::DATE AS utc_day, sensor, count(*) - count(reading) AS missing_count,
    count(*) FILTER (is_sentinel) AS sentinel_count, count(valid_reading) AS valid_count,
    min(valid_reading) AS min_valid, max(valid_reading) AS max_valid,
    count(DISTINCT flight_id) - count(DISTINCT flight_id) FILTER (valid_reading IS NOT NULL) AS dead_flights
FROM sensor_readings
GROUP BY ALL
