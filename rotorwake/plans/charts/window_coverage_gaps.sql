-- uses: window_records
SELECT folder, make_timestamp(start_us + 10000000) AS gap_start, make_timestamp(next_us) AS gap_end,
    ceil((next_us - start_us - 10000000) / 1e7)::BIGINT AS missing_windows,
    place - lag(place, 1, 0) OVER (PARTITION BY folder ORDER BY place) AS windows_before
FROM (
    SELECT folder, start_us, lead(start_us) OVER series AS next_us, row_number() OVER series AS place
    FROM window_records
    WHERE copy_no = 1
    WINDOW series AS (PARTITION BY folder ORDER BY start_us)
)
WHERE next_us - start_us > 10000000
