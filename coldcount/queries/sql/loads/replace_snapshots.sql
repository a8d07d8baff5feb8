WITH reloaded AS (
    SELECT
        fecha_corte,
        min(source_file) AS source_file,
        count(*) AS fact_rows,
        coalesce(sum(toneladas::DECIMAL(18, 2)), 0)::DOUBLE AS toneladas
    FROM {{force_reload}}
    GROUP BY fecha_corte
)
SELECT
    fecha_corte,
    if(fecha_corte IN (SELECT fecha_corte FROM {{latest_file_per_date}}), 'REPLACED', 'KEPT')
        AS action,
    reloaded.source_file,
    published.fact_rows AS rows_before,
    reloaded.fact_rows AS rows_after,
    published.toneladas AS toneladas_before,
    reloaded.toneladas AS toneladas_after
FROM {{scan_fact_history}} AS published JOIN reloaded USING (fecha_corte)
