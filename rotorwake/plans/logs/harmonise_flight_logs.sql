-- uses: log_records
SELECT * EXCLUDE (modified_at, logged_us, paired, pair) FROM log_records
