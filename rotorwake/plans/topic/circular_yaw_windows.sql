-- uses: topic_events
SELECT msg_key, start_time, yaw_count, avg_yaw,
    CASE WHEN length >= 0.001 THEN round((degrees(atan2(east, north)) + 360) % 360, 6) % 360 END AS heading_deg,
    round(length, 6) AS steadiness
FROM (
    SELECT msg_key, make_timestamp(window_us) AS start_time, count(*) AS yaw_count, avg(yaw) AS avg_yaw,
        avg(sin(radians(yaw))) AS east, avg(cos(radians(yaw))) AS north, sqrt(east ^ 2 + north ^ 2) AS length
    FROM topic_events
    WHERE msg_key IS NOT NULL AND yaw IS NOT NULL
    GROUP BY msg_key, window_us
)
