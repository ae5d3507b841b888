-- uses: text_files
-- Every line of a CSV file with its cells. The header is record 0.
SELECT file_path, source, place - 1 AS record_no, line,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: if(regexp_full_match(c, '"([^"]|"")*"'), replace(c[2:-2], '""', '"'), c)
    ) AS cells
FROM (SELECT file_path, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM text_files WHERE is_csv OR is_data)
