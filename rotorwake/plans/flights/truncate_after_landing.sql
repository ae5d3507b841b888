-- uses: first_landings
SELECT DISTINCT flight_samples.*, round(elapsed_s * 1000) IS NOT DISTINCT FROM trigger_ms AS is_trigger
FROM flight_samples LEFT JOIN first_landings USING (flight_id)
WHERE coalesce(round(elapsed_s * 1000) <= trigger_ms, true)
