-- Every slot on every date, and whether own stock is booked on it.
WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT fecha_corte) FROM fact_history)) AS fecha_corte
    FROM {{dim_location}}
),
booked AS (
    SELECT DISTINCT fecha_corte, ubicacion_key, true AS taken
    FROM fact_history
    WHERE almacen_grupo = 'ZORVALIN'
)
SELECT grid.*, coalesce(taken, false) AS taken
FROM grid LEFT JOIN booked USING (fecha_corte, ubicacion_key)
