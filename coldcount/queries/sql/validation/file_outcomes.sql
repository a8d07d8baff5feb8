WITH reasons AS (
    SELECT
        source_file,
        fecha_corte,
        CASE
            WHEN read_error IS NOT NULL THEN 'UNREADABLE'
            WHEN source_file IN (SELECT source_file FROM {{missing_columns}}) THEN 'MISSING_COLUMNS'
            WHEN fecha_corte IS NULL THEN 'NO_DATE'
            WHEN source_file IN (SELECT source_file FROM {{negative_cells}}) THEN 'NEGATIVE'
            WHEN source_file IN (SELECT source_file FROM {{fractional_cells}}) THEN 'FRACTION'
            WHEN source_file NOT IN (SELECT source_file FROM {{coded_rows}}) THEN 'NO_CODES'
            ELSE 'OK'
        END AS reason
    FROM report_files JOIN {{cutoff_date}} USING (source_file)
)
SELECT
    source_file,
    CASE reason WHEN 'OK' THEN 'PROCESADO' WHEN 'NEGATIVE' THEN 'ERROR_NEGATIVOS' ELSE 'ERROR' END
        AS estado,
    reason,
    CASE WHEN reason NOT IN ('UNREADABLE', 'MISSING_COLUMNS') THEN fecha_corte END AS fecha_corte
FROM reasons
