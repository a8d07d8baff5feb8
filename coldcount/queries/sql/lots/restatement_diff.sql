WITH published AS (
    SELECT
        fecha_corte,
        producto_key,
        lote,
        count(*) AS pallets,
        sum(boxes) AS boxes,
        sum(tonnes) AS tonnes
    FROM {{measured_pallets}}
    GROUP BY ALL
),
restated AS (
    SELECT
        fecha_corte,
        producto_key,
        lote,
        count(*) AS pallets,
        sum(cantidad_cajas) AS boxes,
        sum(toneladas::DECIMAL(18, 2)) AS tonnes
    FROM {{force_reload}}
    WHERE fecha_corte IN (SELECT fecha_corte FROM published)
    GROUP BY ALL
)
SELECT
    coalesce(n.fecha_corte, o.fecha_corte) AS fecha_corte,
    coalesce(n.producto_key, o.producto_key) AS producto_key,
    coalesce(n.lote, o.lote) AS lote,
    CASE
        WHEN o.pallets IS NULL THEN 'ADDED'
        WHEN n.pallets IS NULL THEN 'REMOVED'
        ELSE 'CHANGED'
    END AS change,
    (coalesce(n.pallets, 0) - coalesce(o.pallets, 0))::BIGINT AS pallets_change,
    (coalesce(n.boxes, 0) - coalesce(o.boxes, 0))::BIGINT AS cajas_change,
    (coalesce(n.tonnes, 0) - coalesce(o.tonnes, 0))::DOUBLE AS toneladas_change
FROM restated AS n
FULL JOIN published AS o
    ON n.fecha_corte = o.fecha_corte
    AND n.producto_key = o.producto_key
    AND n.lote IS NOT DISTINCT FROM o.lote
WHERE pallets_change <> 0 OR cajas_change <> 0 OR toneladas_change <> 0
