SELECT
    file_path AS source_file,
    octet_length(content) AS size_bytes,
    row_number() OVER (ORDER BY lower(file_path), file_path) AS load_order
FROM inbox_workbooks
WHERE lower(file_path) LIKE '%.xlsx' AND file_path NOT LIKE '%/%' AND file_path NOT LIKE '~$%'
