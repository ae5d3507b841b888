-- uses: settled_polls
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY row_no) AS alert_no, poll_id,
    make_timestamp(time_us) AS polled_at, since_poll_id
FROM (SELECT * FROM settled_polls QUALIFY row_no = min(row_no) OVER (PARTITION BY run_id, stretch))
