SELECT
    fecha_corte,
    cliente_key,
    producto,
    CASE
        WHEN fecha_caducidad IS NULL THEN 'UNKNOWN'
        WHEN fecha_caducidad < fecha_corte THEN 'EXPIRED'
        WHEN fecha_caducidad - fecha_corte <= 30 THEN 'DAYS_0_30'
        WHEN fecha_caducidad - fecha_corte <= 90 THEN 'DAYS_31_90'
        ELSE 'LATER'
    END AS band,
    sum(tonnes)::DOUBLE AS toneladas,
    sum(boxes)::BIGINT AS cantidad_cajas,
    sum(pallets)::BIGINT AS pallets,
    min(fecha_caducidad) AS earliest_expiry
FROM {{measured_pallets}}
GROUP BY ALL
