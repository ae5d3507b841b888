-- uses: samples
SELECT flight_id, row_number() OVER flight AS phase_no, state, lead(state) OVER flight AS next_state, start_s,
    coalesce(lead(start_s) OVER flight, last_s) AS end_s, samples, max_height_cm
FROM (
    SELECT flight_id, state, min(elapsed_s) AS start_s, max(elapsed_s) AS last_s, count(*) AS samples,
        max(true_height) AS max_height_cm
    FROM (
        SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY ms)
            - row_number() OVER (PARTITION BY flight_id, state ORDER BY ms) AS run
        FROM samples WHERE state IS NOT NULL
    )
    GROUP BY flight_id, state, run
)
WINDOW flight AS (PARTITION BY flight_id ORDER BY start_s)
