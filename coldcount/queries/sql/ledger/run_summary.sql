SELECT
    'incremental' AS mode,
    count(*) FILTER (estado = 'PROCESADO') AS processed,
    count(*) FILTER (estado <> 'PROCESADO') AS errors,
    (SELECT count(*) FROM report_files) - count(*) AS skipped
FROM {{pending_outcomes}}
UNION ALL
SELECT 'force', count(*) FILTER (estado = 'PROCESADO'), count(*) FILTER (estado <> 'PROCESADO'), 0
FROM {{file_outcomes}}
