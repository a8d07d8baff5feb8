SELECT
    fecha_corte,
    last(source_file ORDER BY lower(source_file), source_file) AS source_file,
    count(*) AS accepted_files
FROM {{file_outcomes}}
WHERE estado = 'PROCESADO'
GROUP BY fecha_corte
