WITH lots AS (
    SELECT fecha_corte, producto_key, lote, sum(pallets) AS pallets, sum(boxes) AS boxes
    FROM {{measured_pallets}}
    GROUP BY ALL
),
calendar AS {{snapshot_calendar}},
earlier AS (
    SELECT lots.* REPLACE (next_date AS fecha_corte) FROM lots JOIN calendar USING (fecha_corte)
),
compared AS (
    SELECT
        coalesce(n.fecha_corte, o.fecha_corte) AS fecha_corte,
        coalesce(n.producto_key, o.producto_key) AS producto_key,
        coalesce(n.lote, o.lote) AS lote,
        CASE
            WHEN o.pallets IS NULL THEN 'ARRIVED'
            WHEN n.pallets IS NULL THEN 'LEFT'
            ELSE 'CHANGED'
        END AS movement,
        (coalesce(n.pallets, 0) - coalesce(o.pallets, 0))::BIGINT AS pallets_change,
        (coalesce(n.boxes, 0) - coalesce(o.boxes, 0))::BIGINT AS cajas_change
    FROM lots AS n
    FULL JOIN earlier AS o
        ON n.fecha_corte = o.fecha_corte
        AND n.producto_key = o.producto_key
        AND n.lote IS NOT DISTINCT FROM o.lote
)
SELECT fecha_corte, producto_key, lote, previous_date, movement, pallets_change, cajas_change
FROM compared JOIN calendar USING (fecha_corte)
WHERE previous_date IS NOT NULL AND (pallets_change <> 0 OR cajas_change <> 0)
