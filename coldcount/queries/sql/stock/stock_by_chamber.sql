SELECT
    fecha_corte,
    almacen,
    camara,
    sum(tonnes)::DOUBLE AS toneladas,
    sum(boxes)::BIGINT AS cantidad_cajas,
    sum(pallets)::BIGINT AS pallets
FROM {{measured_pallets}}
GROUP BY ALL
