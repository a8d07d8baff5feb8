SELECT
    'fecha_corte=' || fecha_corte AS folder,
    fecha_corte,
    min(source_file) AS source_file,
    count(*) AS fact_rows,
    count(DISTINCT lote) AS lots,
    sum(tonnes)::DOUBLE AS toneladas,
    min(snapshot_row_id) AS smallest_id,
    max(snapshot_row_id) AS largest_id
FROM {{measured_pallets}}
GROUP BY fecha_corte
