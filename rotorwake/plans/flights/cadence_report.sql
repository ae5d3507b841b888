-- uses: samples
SELECT flight_id, count(*) AS samples, (max(ms) - min(ms)) / 1000 AS duration_s,
    count(gap_ms) / nullif(duration_s, 0) AS rate_hz, median(gap_ms) / 1000 AS median_gap_s,
    max(gap_ms) / 1000 AS max_gap_s, count(*) FILTER (gap_ms > 550) AS late_gaps,
    sum(if(gap_ms > 550, gap_ms - 500, 0)) / 1000 AS lost_s
FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY flight_id ORDER BY ms) AS gap_ms FROM samples)
GROUP BY flight_id
