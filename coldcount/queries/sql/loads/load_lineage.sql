WITH attempts AS (
    SELECT
        *,
        arg_max(source_file, (lower(source_file), source_file))
            OVER (PARTITION BY fecha_corte, estado) AS supplier,
        CASE
            WHEN estado <> 'PROCESADO' THEN 'REJECTED'
            WHEN supplier = source_file THEN 'STORED'
            ELSE 'SUPERSEDED'
        END AS effect
    FROM {{pending_outcomes}}
),
kept AS (SELECT source_file, count(*) AS n FROM {{coded_rows}} GROUP BY ALL),
earlier AS (SELECT fecha_corte, count(*) AS n FROM fact_history GROUP BY ALL),
logged AS (
    SELECT * FROM {{append_ledger}} EXCEPT ALL SELECT coalesce(COLUMNS(*), '') FROM load_ledger
)
SELECT
    archivo_original,
    fecha_archivo,
    attempts.estado,
    effect,
    if(effect = 'STORED', 'fecha_corte=' || fecha_archivo, NULL) AS folder,
    if(effect = 'SUPERSEDED', supplier, NULL) AS superseded_by,
    if(effect = 'STORED', kept.n, 0) AS rows_stored,
    if(effect = 'STORED', coalesce(earlier.n, 0), 0) AS rows_replaced,
    CASE effect
        WHEN 'STORED' THEN format('OK: stored {} row(s) in {}', rows_stored, folder)
        WHEN 'SUPERSEDED' THEN 'OK: superseded by ' || supplier
        ELSE logged.observacion
    END AS observacion
FROM attempts
JOIN logged ON archivo_original = source_file
LEFT JOIN kept USING (source_file)
LEFT JOIN earlier USING (fecha_corte)
