-- uses: samples, first_landings
SELECT flight_id, since_ms / 1000 AS landed_since_s, trigger_ms / 1000 AS trigger_s,
    count(*) FILTER (coalesce(ms <= trigger_ms, true)) AS kept_samples, count(*) FILTER (ms > trigger_ms) AS cut_samples
FROM samples LEFT JOIN first_landings USING (flight_id)
GROUP BY ALL
