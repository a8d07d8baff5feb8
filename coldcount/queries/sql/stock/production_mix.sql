SELECT
    fecha_corte,
    tipo_produccion,
    sum(tonnes)::DOUBLE AS toneladas,
    sum(boxes)::BIGINT AS cantidad_cajas,
    sum(pallets)::BIGINT AS pallets,
    sum(tonnes) / nullif(sum(sum(tonnes)) OVER (PARTITION BY fecha_corte), 0) AS toneladas_share
FROM {{measured_pallets}}
GROUP BY fecha_corte, tipo_produccion
