-- uses: topic_events
SELECT if(msg_key IS NULL, 'keyless', 'keyed') AS sender, allowance_s, count(*) AS event_count,
    count(*) FILTER (delay_us > allowance_s * 1e6) AS delayed_count,
    count(*) FILTER (disorder_us > allowance_s * 1e6) AS disordered_count,
    count(*) FILTER (delay_us < -allowance_s * 1e6) AS early_count
FROM (
    SELECT *, unnest([1, 10, 60, 600, 3600, 86400]) AS allowance_s
    FROM (SELECT *, max(time_us) OVER (PARTITION BY partition_id ORDER BY msg_offset) - time_us AS disorder_us
        FROM topic_events)
)
GROUP BY ALL
