WITH chosen AS {{latest_file_per_date}}
SELECT * FROM {{fact_snapshot}} WHERE source_file IN (SELECT source_file FROM chosen)
UNION ALL BY NAME
SELECT * FROM fact_history WHERE fecha_corte NOT IN (SELECT fecha_corte FROM chosen)
