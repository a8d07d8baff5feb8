WITH grid AS (
    SELECT almacen, unnest((SELECT list(DISTINCT fecha_corte) FROM fact_history)) AS fecha_corte
    FROM (SELECT DISTINCT almacen FROM fact_history)
),
held AS (
    SELECT grid.fecha_corte, grid.almacen, coalesce(sum(f.pallets), 0)::BIGINT AS pallets
    FROM grid
    LEFT JOIN fact_history AS f
        ON f.fecha_corte = grid.fecha_corte AND f.almacen IS NOT DISTINCT FROM grid.almacen
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN count(*) OVER earlier = 7 THEN (median(pallets) OVER earlier)::BIGINT END
        AS usual_pallets,
    CASE
        WHEN usual_pallets IS NULL THEN 'NO_BASELINE'
        WHEN pallets < usual_pallets / 2 THEN 'LOW'
        WHEN pallets > usual_pallets * 2 THEN 'HIGH'
        ELSE 'NORMAL'
    END AS finding
FROM held
WINDOW earlier AS (
    PARTITION BY almacen ORDER BY fecha_corte ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
