WITH daily AS (
    SELECT
        producto_key, lote, almacen, camara, estado_producto, fecha_corte,
        sum(pallets)::BIGINT AS pallets
    FROM fact_history
    WHERE lote <> ''
    GROUP BY ALL
),
stays AS (
    SELECT
        *,
        snapshot_number - count(*) OVER (
            PARTITION BY producto_key, lote, almacen, camara, estado_producto ORDER BY fecha_corte
        ) AS snapshots_missed
    FROM daily JOIN {{snapshot_calendar}} USING (fecha_corte)
)
SELECT
    producto_key, lote, almacen, camara, estado_producto,
    min(fecha_corte) AS first_date,
    max(fecha_corte) AS last_date,
    count(*) AS snapshots,
    max(pallets) AS peak_pallets,
    max(fecha_corte) = (SELECT max(fecha_corte) FROM fact_history) AS still_there
FROM stays
GROUP BY producto_key, lote, almacen, camara, estado_producto, snapshots_missed
