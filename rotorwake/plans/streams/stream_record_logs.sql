-- uses: numbered_polls
SELECT run_id, flight_id, if(stop_s IS NULL, 'open', 'uploaded') AS status, record_count, last_elapsed_s, avg_height_cm,
    if(stop_s IS NULL, NULL, record_count) AS stored_records,
    if(stop_s IS NULL, NULL, 'drone-logs/run_' || run_id || '/' || flight_id || '.csv') AS object_key
FROM (
    SELECT runs.run_id, flight_id, stop_s, count(poll_id) AS record_count, round(max(elapsed), 3) AS last_elapsed_s,
        avg(height) AS avg_height_cm
    FROM (
        SELECT run_id, min(monotonic_s) FILTER (NOT is_poll) AS stop_s,
            first(strftime(make_timestamp(time_us + utc_offset_min * 60000000::BIGINT), 'flight_%Y%m%d_%H%M%S')
                ORDER BY monotonic_s, is_poll, id) AS flight_id
        FROM (
            SELECT run_id, monotonic_s, true AS is_poll, poll_id AS id, time_us, utc_offset_min FROM numbered_polls
            UNION ALL
            SELECT run_id, monotonic_s, false, stop_id, epoch_us(stopped_at), utc_offset_min FROM run_stops
        )
        GROUP BY run_id
    ) AS runs
    LEFT JOIN numbered_polls AS polls ON polls.run_id = runs.run_id AND monotonic_s < coalesce(stop_s, 'inf'::DOUBLE)
    GROUP BY ALL
)
