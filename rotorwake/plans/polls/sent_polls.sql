-- uses: numbered_polls
-- The polls before the first that is 60 s into its run and follows 120 others.
SELECT poll_id, run_id, row_no, time_us, height, angle_y AS pitch, angle_x AS roll, angle_z AS yaw, battery
FROM numbered_polls
QUALIFY NOT bool_or(round(elapsed, 6) >= 60 AND row_no > 120) OVER (PARTITION BY run_id ORDER BY row_no)
