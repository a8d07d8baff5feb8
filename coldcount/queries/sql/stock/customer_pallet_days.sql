WITH days AS (
    SELECT unnest(generate_series(min(fecha_corte), max(fecha_corte), INTERVAL 1 DAY))::DATE AS day
    FROM fact_history
)
SELECT
    strftime(day, '%Y-%m') AS anio_mes,
    cliente_key,
    almacen_grupo,
    count(DISTINCT day) AS days_with_stock,
    sum(pallets)::BIGINT AS pallet_days,
    sum(tonnes)::DOUBLE AS tonne_days
FROM days
ASOF JOIN {{snapshot_calendar}} ON day >= fecha_corte
JOIN {{measured_pallets}} USING (fecha_corte)
GROUP BY ALL
