WITH logged AS (
    SELECT fecha_corte, count(*) AS loads
    FROM {{pending_outcomes}}
    WHERE estado = 'PROCESADO'
    GROUP BY ALL
)
SELECT
    fecha_corte,
    min(source_file) AS source_file,
    count(*) AS fact_rows,
    count(DISTINCT snapshot_row_id) AS distinct_ids,
    coalesce(sum(toneladas::DECIMAL(18, 2)), 0)::DOUBLE AS toneladas,
    coalesce(min(loads), 0) AS new_loads,
    true AS in_dim_date
FROM {{incremental_load}} LEFT JOIN logged USING (fecha_corte)
GROUP BY fecha_corte
