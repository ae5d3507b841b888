-- uses: sensor_readings
SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, count(a.valid_reading + b.valid_reading) AS pair_count,
    CASE WHEN regr_sxx(a.valid_reading, b.valid_reading) > 0 AND regr_syy(a.valid_reading, b.valid_reading) > 0
        THEN round(corr(a.valid_reading, b.valid_reading), 9)
    END AS correlation
FROM sensor_readings a JOIN sensor_readings b USING (flight_id, ms)
WHERE a.sensor < b.sensor
GROUP BY ALL
