-- uses: bronze_with_files
SELECT * EXCLUDE (file_name) FROM bronze_with_files
