SELECT
    source_file,
    CASE WHEN count(sheet_row) > 0 THEN min(fecha_corte) END AS fecha_corte,
    count(sheet_row) AS fact_rows,
    count(sheet_row) > 0 AND min(fecha_corte) IS NOT NULL AS storable
FROM {{cutoff_date}} LEFT JOIN {{coded_rows}} USING (source_file)
GROUP BY source_file
