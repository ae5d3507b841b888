-- uses: samples
SELECT (row_number() OVER (ORDER BY peak_accel DESC, flight_id, touchdown_s))::INTEGER AS landing_rank, *
FROM (
    SELECT flight_id, elapsed_s AS touchdown_s,
        max(round(sqrt(accel_x ^ 2 + accel_y ^ 2 + accel_z ^ 2), 6))
            OVER (flight RANGE BETWEEN 1000 PRECEDING AND 1000 FOLLOWING) AS peak_accel
    FROM samples
    WINDOW flight AS (PARTITION BY flight_id ORDER BY ms)
    QUALIFY state = 'ModeFlight.Ready' AND lag(state IGNORE NULLS) OVER flight = 'ModeFlight.Landing'
)
WHERE peak_accel IS NOT NULL
QUALIFY landing_rank <= 100
