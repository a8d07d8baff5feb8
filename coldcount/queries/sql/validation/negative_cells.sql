SELECT
    source_file,
    sheet_row,
    column_name,
    value,
    raw_code,
    raw_product,
    row_number() OVER (PARTITION BY source_file ORDER BY column_order, sheet_row) AS entry_number
FROM {{number_cells}} JOIN report_rows USING (source_file, sheet_row)
WHERE value < 0
