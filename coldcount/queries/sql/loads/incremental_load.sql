WITH chosen AS (
    SELECT fecha_corte, last(source_file ORDER BY lower(source_file), source_file) AS source_file
    FROM {{pending_outcomes}}
    WHERE estado = 'PROCESADO'
    GROUP BY fecha_corte
)
SELECT * FROM {{fact_snapshot}} WHERE source_file IN (SELECT source_file FROM chosen)
UNION ALL BY NAME
SELECT * FROM fact_history WHERE fecha_corte NOT IN (SELECT fecha_corte FROM chosen)
