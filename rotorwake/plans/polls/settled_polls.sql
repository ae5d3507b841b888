-- uses: numbered_polls
-- The landed polls that come 3 s or more after the start of their stretch.
SELECT *, first(poll_id) OVER within_stretch AS since_poll_id
FROM (SELECT *, row_no - row_number() OVER (PARTITION BY run_id ORDER BY row_no) AS stretch
    FROM numbered_polls WHERE landed)
WINDOW within_stretch AS (PARTITION BY run_id, stretch ORDER BY row_no)
QUALIFY round(monotonic_s - first(monotonic_s) OVER within_stretch, 6) >= 3
