-- uses: text_files
SELECT 'drone-logs/' || file_name AS object_key, file_path AS source_path, strlen(body) AS size_bytes,
    sha256(body) AS sha256, count(*) OVER (PARTITION BY file_name) AS uploads
FROM text_files
WHERE is_log AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, file_path DESC) = 1
