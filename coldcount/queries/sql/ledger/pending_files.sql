SELECT source_file, count(archivo_original) AS earlier_attempts
FROM report_files LEFT JOIN load_ledger ON archivo_original = source_file
GROUP BY source_file
HAVING count(*) FILTER (estado = 'PROCESADO') = 0
