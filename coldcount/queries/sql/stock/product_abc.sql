WITH ranked AS (
    SELECT
        producto_key,
        sum(tonnes) AS weight,
        row_number() OVER by_weight AS stock_rank,
        sum(sum(tonnes)) OVER by_weight AS cumulative,
        sum(sum(tonnes)) OVER () AS whole
    FROM {{measured_pallets}}
    GROUP BY producto_key
    WINDOW by_weight AS (ORDER BY sum(tonnes) DESC, producto_key)
)
SELECT
    producto_key,
    weight::DOUBLE / (SELECT count(DISTINCT fecha_corte) FROM fact_history) AS average_toneladas,
    stock_rank,
    cumulative / nullif(whole, 0) AS cumulative_share,
    CASE
        WHEN (cumulative - weight) * 100 < whole * 80 THEN 'A'
        WHEN (cumulative - weight) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
