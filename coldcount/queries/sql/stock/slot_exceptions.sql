WITH bookings AS (
    SELECT
        fecha_corte,
        ubicacion_key,
        almacen_grupo = 'ZORVALIN' AS own,
        es_operativa,
        sum(pallets)::BIGINT AS pallets,
        count(DISTINCT (producto_key, lote)) AS lots
    FROM fact_history LEFT JOIN {{dim_location}} USING (ubicacion_key)
    WHERE ubicacion_key IS NOT NULL
    GROUP BY ALL
)
SELECT fecha_corte, ubicacion_key, problem, pallets, lots
FROM (
    SELECT *, 'UNKNOWN_SLOT' AS problem FROM bookings WHERE own AND es_operativa IS NULL
    UNION ALL SELECT *, 'CLOSED_CHAMBER' FROM bookings WHERE own AND es_operativa = 0
    UNION ALL SELECT *, 'SHARED_SLOT' FROM bookings
    WHERE own AND es_operativa IS NOT NULL AND pallets > 1
    UNION ALL SELECT *, 'EXTERNAL_STOCK' FROM bookings WHERE NOT own AND es_operativa IS NOT NULL
)
