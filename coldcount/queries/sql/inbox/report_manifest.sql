-- The workbook manifest, given the decoded workbooks as staged reports.
SELECT
    source_file,
    read_error IS NULL AS readable,
    header,
    coalesce(n, 0) AS data_rows,
    estado,
    reason,
    fecha_corte
FROM report_files
JOIN {{file_outcomes}} USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM report_rows GROUP BY ALL) USING (source_file)
