-- uses: bronze_with_files
SELECT * FROM bronze_with_files
