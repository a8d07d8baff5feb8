SELECT
    source_file,
    sheet_row,
    max(value) FILTER (column_name = 'raw_expiry') AS fecha_caducidad,
    max(value) FILTER (column_name = 'raw_made') AS fecha_fabricacion
FROM {{date_cells}}
GROUP BY ALL
