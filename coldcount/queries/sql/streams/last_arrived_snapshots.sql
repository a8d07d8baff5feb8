-- The fact after a streaming load, given the decoded workbooks as staged reports.
SELECT *
FROM {{fact_snapshot}}
WHERE source_file IN (
    SELECT last(source_file ORDER BY arrived_at, lower(source_file), source_file)
    FROM report_files JOIN {{file_outcomes}} USING (source_file)
    WHERE estado = 'PROCESADO'
    GROUP BY fecha_corte
)
