-- uses: log_records
SELECT * EXCLUDE (file_path, record_no, modified_at),
    CASE WHEN file_path IS NULL THEN 'kept' WHEN bool_or(file_path IS NULL) OVER same_sample THEN 'matched'
        ELSE 'inserted' END AS outcome
FROM (
    SELECT * FROM flight_samples
    UNION ALL BY NAME
    SELECT * EXCLUDE (logged_us, paired, pair, schema_version) FROM log_records WHERE elapsed_s IS NOT NULL
)
WINDOW same_sample AS (PARTITION BY flight_id, elapsed_s)
QUALIFY row_number() OVER (same_sample ORDER BY modified_at DESC NULLS LAST, file_path DESC, record_no DESC) = 1
