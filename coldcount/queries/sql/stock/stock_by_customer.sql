SELECT
    fecha_corte,
    cliente_key,
    sum(tonnes)::DOUBLE AS toneladas,
    sum(boxes)::BIGINT AS cantidad_cajas,
    sum(pallets)::BIGINT AS pallets,
    count(DISTINCT producto_key) AS products,
    sum(tonnes) / nullif(sum(sum(tonnes)) OVER (PARTITION BY fecha_corte), 0) AS toneladas_share,
    rank() OVER (PARTITION BY fecha_corte ORDER BY sum(tonnes) DESC) AS toneladas_rank
FROM {{measured_pallets}}
GROUP BY fecha_corte, cliente_key
