SELECT source_file, min(sheet_row) AS dating_row, arg_min(value, sheet_row) AS fecha_corte
FROM report_files
LEFT JOIN (
    SELECT * FROM {{date_cells}} WHERE column_name = 'raw_updated' AND value IS NOT NULL
) USING (source_file)
GROUP BY ALL
