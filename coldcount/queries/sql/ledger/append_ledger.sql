WITH coded AS (SELECT source_file, count(*) AS coded_rows FROM {{coded_rows}} GROUP BY ALL)
SELECT coalesce(COLUMNS(*), '') FROM load_ledger
UNION ALL
SELECT
    source_file,
    coalesce(fecha_corte::VARCHAR, ''),
    '2026-07-15 06:00:00',
    estado,
    if(estado = 'PROCESADO', strftime(fecha_corte, 'inventario_%d-%m-%Y.xlsx'), ''),
    '',
    reason || ': ' || CASE reason
        WHEN 'UNREADABLE' THEN read_error
        WHEN 'MISSING_COLUMNS' THEN missing
        WHEN 'NO_DATE' THEN 'no readable update time'
        WHEN 'NEGATIVE' THEN negative_cells || ' cell(s) below zero'
        WHEN 'FRACTION' THEN fractional_cells || ' cell(s) not whole'
        WHEN 'NO_CODES' THEN 'no row has a product code'
        ELSE coded_rows || ' of ' || rows_seen || ' row(s) kept'
    END
FROM {{stream_file_outcomes}}
JOIN {{pending_files}} USING (source_file)
JOIN report_files USING (source_file)
LEFT JOIN {{missing_columns}} USING (source_file)
LEFT JOIN coded USING (source_file)
