-- uses: csv_lines, csv_columns
-- One row per record and header name: the cell as text, as a number and as a time.
SELECT file_path, source, record_no, name, nullif(cells[position], '') AS cell,
    CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE)
    END AS number,
    CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
        AND cell NOT LIKE '0000%'
        THEN epoch_us(TRY_CAST(cell || if(regexp_matches(cell, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS TIMESTAMPTZ))
    END AS time_us
FROM csv_lines JOIN csv_columns USING (file_path, source)
WHERE record_no > 0
