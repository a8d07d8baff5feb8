WITH sightings AS (
    SELECT *, min(fecha_corte) OVER lot AS first_seen, max(fecha_corte) OVER lot AS last_seen
    FROM {{measured_pallets}}
    WHERE lote <> ''
    WINDOW lot AS (PARTITION BY producto_key, lote)
)
SELECT
    producto_key,
    lote,
    first_seen,
    last_seen,
    sum(pallets)::BIGINT AS pallets,
    sum(boxes)::BIGINT AS cantidad_cajas,
    last_seen = (SELECT max(fecha_corte) FROM fact_history) AS in_stock
FROM sightings
WHERE fecha_corte = last_seen
GROUP BY producto_key, lote, first_seen, last_seen
