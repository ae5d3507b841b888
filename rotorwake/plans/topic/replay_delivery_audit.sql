-- uses: samples, topic_events
SELECT flight_id, count(time_us) AS sendable, count(*) FILTER (arrived) AS delivered,
    min(elapsed_s) FILTER (time_us IS NOT NULL AND NOT arrived) AS first_undelivered_s,
    CASE WHEN delivered = 0 THEN 'none' WHEN delivered = sendable THEN 'complete' ELSE 'partial' END AS status
FROM (
    SELECT *, EXISTS (
        FROM topic_events e
        WHERE e.msg_key IS NULL AND e.time_us = s.time_us
            AND e.height IS NOT DISTINCT FROM s.height_cm
            AND e.pitch IS NOT DISTINCT FROM s.angle_pitch_deg
            AND e.roll IS NOT DISTINCT FROM s.angle_roll_deg
            AND e.yaw IS NOT DISTINCT FROM s.angle_yaw_deg
            AND e.battery IS NOT DISTINCT FROM s.battery_percent
    ) AS arrived
    FROM samples s
)
GROUP BY flight_id
