SELECT
    fecha_corte,
    sum(tonnes)::DOUBLE AS toneladas,
    sum(boxes)::BIGINT AS cantidad_cajas,
    sum(pallets)::BIGINT AS pallets,
    lag(fecha_corte) OVER by_date AS previous_date,
    (sum(tonnes) - lag(sum(tonnes)) OVER by_date)::DOUBLE AS toneladas_change,
    (sum(boxes) - lag(sum(boxes)) OVER by_date)::BIGINT AS cajas_change,
    (sum(pallets) - lag(sum(pallets)) OVER by_date)::BIGINT AS pallets_change
FROM {{measured_pallets}}
GROUP BY fecha_corte
WINDOW by_date AS (ORDER BY fecha_corte)
