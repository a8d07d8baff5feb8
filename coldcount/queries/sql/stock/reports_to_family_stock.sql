SELECT
    fecha_corte,
    producto,
    coalesce(sum(toneladas::DECIMAL(18, 2)), 0)::DOUBLE AS toneladas,
    coalesce(sum(cantidad_cajas), 0)::BIGINT AS cantidad_cajas,
    count(*) AS pallets
FROM {{clean_inventory}}
WHERE source_file IN (SELECT source_file FROM {{latest_file_per_date}})
GROUP BY fecha_corte, producto
