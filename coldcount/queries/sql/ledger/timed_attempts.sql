-- The ledger entries with an exact state and time.
SELECT *, try_strptime(fecha_procesamiento, '%Y-%m-%d %H:%M:%S') AS attempted_at
FROM load_ledger
WHERE estado IN ('PROCESADO', 'ERROR', 'ERROR_NEGATIVOS')
    AND strftime(attempted_at, '%Y-%m-%d %H:%M:%S') = fecha_procesamiento
    AND year(attempted_at) > 0
