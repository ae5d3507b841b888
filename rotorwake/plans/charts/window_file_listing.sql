-- uses: text_files
SELECT folder, file_name, record_count FROM text_files WHERE is_data
