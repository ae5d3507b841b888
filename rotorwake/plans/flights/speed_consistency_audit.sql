-- uses: samples
SELECT flight_id, count(*) AS samples, count(*) - count(speed_cms) AS missing_speeds,
    count(*) FILTER (difference > 0.002) AS wrong_speeds, count(*) FILTER (speed_cms < 0) AS negative_speeds,
    max(difference) FILTER (difference > 0.002) AS max_error_cms
FROM (SELECT *, abs(speed_cms - sqrt(coalesce(flow_vx_cms, 0) ^ 2 + coalesce(flow_vy_cms, 0) ^ 2)) AS difference
    FROM samples)
GROUP BY flight_id
