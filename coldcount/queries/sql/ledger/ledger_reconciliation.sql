WITH logged AS (
    SELECT
        try_cast(fecha_archivo AS DATE) AS fecha_corte,
        count(*) AS loads,
        last(archivo_original ORDER BY attempted_at, lower(archivo_original), archivo_original)
            AS ledger_file
    FROM {{timed_attempts}}
    WHERE estado = 'PROCESADO'
        AND archivo_original <> ''
        AND regexp_full_match(fecha_archivo, '\d{4}-\d\d-\d\d')
        AND year(fecha_corte) > 0
    GROUP BY fecha_corte
),
stored AS (
    SELECT fecha_corte, min(source_file) AS stored_file, count(*) AS fact_rows
    FROM fact_history
    GROUP BY ALL
)
SELECT
    fecha_corte,
    coalesce(loads, 0) AS loads,
    ledger_file,
    stored_file,
    coalesce(fact_rows, 0) AS fact_rows,
    CASE
        WHEN stored_file IS NULL THEN 'NOT_STORED'
        WHEN ledger_file IS NULL THEN 'NOT_LOGGED'
        WHEN ledger_file = stored_file THEN 'MATCH'
        ELSE 'OTHER_FILE'
    END AS finding
FROM logged FULL JOIN stored USING (fecha_corte)
