SELECT source_file, sheet_row, column_name, value
FROM {{number_cells}} JOIN {{coded_rows}} USING (source_file, sheet_row)
WHERE column_name <> 'Presentación' AND value <> floor(value)
