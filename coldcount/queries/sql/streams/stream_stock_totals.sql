SELECT
    fecha_corte,
    almacen_grupo,
    producto,
    sum(tonnes)::DOUBLE AS toneladas,
    sum(boxes)::BIGINT AS cantidad_cajas,
    sum(pallets)::BIGINT AS pallets,
    count(DISTINCT (producto_key, lote)) FILTER (lote IS NOT NULL) AS lots
FROM {{measured_pallets}}
GROUP BY ALL
