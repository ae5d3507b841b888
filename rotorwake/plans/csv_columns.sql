-- uses: csv_lines
-- The names in each file's header, with the first position of each.
SELECT file_path, source, name, min(position) AS position
FROM csv_lines, unnest(cells) WITH ORDINALITY AS header(name, position)
WHERE record_no = 0 AND name <> ''
GROUP BY ALL
