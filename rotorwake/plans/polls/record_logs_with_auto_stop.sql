-- uses: numbered_polls, settled_polls
SELECT run_id,
    CASE WHEN landing_row < coalesce(limit_row, landing_row + 1) THEN 'landed'
        WHEN limit_row IS NOT NULL THEN 'time_limit' ELSE 'end_of_input' END AS stop_reason,
    count(*) AS rows_written, arg_max(poll_id, row_no) AS last_poll_id
FROM numbered_polls
LEFT JOIN (SELECT run_id, min(row_no) AS landing_row FROM settled_polls GROUP BY ALL) USING (run_id)
LEFT JOIN (SELECT run_id, min(row_no) AS limit_row FROM numbered_polls WHERE round(elapsed, 6) >= 120 GROUP BY ALL)
    USING (run_id)
WHERE coalesce(row_no <= landing_row, true) AND coalesce(row_no < limit_row, true)
GROUP BY run_id, landing_row, limit_row
