WITH grid AS (
    SELECT
        producto_key,
        unnest((SELECT list(DISTINCT fecha_corte) FROM fact_history)) AS fecha_corte
    FROM (SELECT DISTINCT producto_key FROM fact_history)
),
points AS (
    SELECT
        producto_key,
        fecha_corte - (SELECT max(fecha_corte) FROM fact_history) AS x,
        coalesce(sum(pallets), 0) AS y
    FROM grid LEFT JOIN fact_history USING (producto_key, fecha_corte)
    GROUP BY producto_key, fecha_corte
),
lines AS (
    SELECT
        producto_key,
        if(count(*) > 1, regr_slope(y, x), 0) AS slope,
        avg(y) - slope * avg(x) AS level
    FROM points
    GROUP BY producto_key
),
results AS (
    SELECT
        producto_key,
        slope,
        level,
        greatest(level + 14 * slope, 0) AS forecast,
        sqrt(avg((y - level - slope * x) ** 2)) AS spread
    FROM points JOIN lines USING (producto_key)
    GROUP BY producto_key, slope, level
)
SELECT
    producto_key,
    if(abs(slope) > 1e-6, slope, 0) AS pallets_per_day,
    if(abs(level) > 1e-6, level, 0) AS fitted_pallets,
    if(forecast > 1e-6, forecast, 0) AS forecast_pallets,
    if(spread > 1e-6, spread, 0) AS rmse
FROM results
