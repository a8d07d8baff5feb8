WITH daily AS (
    SELECT producto_key, fecha_corte, producto, presentacion, tipo_produccion
    FROM fact_history
    GROUP BY producto_key, fecha_corte, producto, presentacion, tipo_produccion
    QUALIFY row_number() OVER (
        PARTITION BY producto_key, fecha_corte
        ORDER BY count(*) DESC, producto, presentacion NULLS FIRST, tipo_produccion
    ) = 1
),
starts AS (
    SELECT *, [producto, presentacion, tipo_produccion] AS description
    FROM daily
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY producto_key ORDER BY fecha_corte)
)
SELECT
    producto_key,
    (row_number() OVER by_date)::INTEGER AS version,
    producto,
    presentacion,
    tipo_produccion,
    fecha_corte AS valid_from,
    lead(fecha_corte) OVER by_date AS valid_to
FROM starts
WINDOW by_date AS (PARTITION BY producto_key ORDER BY fecha_corte)
