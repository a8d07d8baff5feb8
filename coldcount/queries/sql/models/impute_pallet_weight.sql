WITH training AS (
    SELECT producto_key, producto, cantidad_cajas::DOUBLE AS x, toneladas AS y
    FROM fact_history
    WHERE cantidad_cajas > 0 AND toneladas > 0
),
products AS (SELECT producto_key, sum(x * y) / sum(x * x) AS own_rate FROM training GROUP BY ALL),
families AS (SELECT producto, sum(x * y) / sum(x * x) AS family_rate FROM training GROUP BY ALL)
SELECT
    snapshot_row_id,
    fecha_corte,
    producto_key,
    cantidad_cajas,
    CASE WHEN own_rate > 0 THEN 'PRODUCT' WHEN family_rate > 0 THEN 'FAMILY' ELSE 'NONE' END
        AS basis,
    cantidad_cajas * coalesce(own_rate, family_rate) AS estimated_toneladas
FROM fact_history LEFT JOIN products USING (producto_key) LEFT JOIN families USING (producto)
WHERE toneladas IS NULL AND cantidad_cajas > 0
