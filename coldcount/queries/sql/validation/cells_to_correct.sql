-- The faulty cells of the pending reports that such cells block.
WITH cells AS (
    SELECT source_file, sheet_row, column_name, value, 'NEGATIVE' AS problem FROM {{negative_cells}}
    UNION ALL
    SELECT *, 'FRACTION' FROM {{fractional_cells}}
)
SELECT
    source_file,
    fecha_corte,
    sheet_row,
    column_name,
    problem,
    value,
    raw_code,
    raw_product,
    count(*) OVER (PARTITION BY source_file, problem, column_name) AS column_cells,
    count(*) OVER (PARTITION BY source_file, problem) AS file_cells
FROM cells
JOIN report_rows USING (source_file, sheet_row)
JOIN {{pending_outcomes}} USING (source_file)
WHERE reason IN ('NEGATIVE', 'FRACTION')
