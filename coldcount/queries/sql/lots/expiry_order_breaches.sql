WITH lots AS (
    SELECT
        fecha_corte, cliente_key, producto_key, lote,
        sum(pallets) AS pallets,
        min(fecha_caducidad) AS expiry
    FROM fact_history
    WHERE cliente_key IS NOT NULL AND lote IS NOT NULL
    GROUP BY ALL
),
earlier AS (
    SELECT lots.* REPLACE (next_date AS fecha_corte)
    FROM lots JOIN {{snapshot_calendar}} USING (fecha_corte)
    WHERE next_date IS NOT NULL
),
steps AS (
    SELECT earlier.*, (earlier.pallets - coalesce(lots.pallets, 0))::BIGINT AS fall
    FROM earlier LEFT JOIN lots USING (fecha_corte, cliente_key, producto_key, lote)
)
SELECT
    fecha_corte,
    cliente_key,
    producto_key,
    drawn.lote,
    drawn.fall AS pallets_drawn,
    drawn.expiry,
    min(waiting.expiry) AS earliest_waiting_expiry
FROM steps AS drawn JOIN steps AS waiting USING (fecha_corte, cliente_key, producto_key)
WHERE drawn.fall > 0
    AND waiting.fall <= 0
    AND waiting.expiry >= fecha_corte
    AND waiting.expiry < drawn.expiry
GROUP BY ALL
