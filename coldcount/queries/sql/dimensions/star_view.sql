WITH customers AS (
    SELECT DISTINCT ON (cliente_key) * FROM {{dim_customer}} ORDER BY cliente NULLS FIRST
),
products AS (
    SELECT DISTINCT ON (producto_key) *
    FROM {{dim_product}}
    ORDER BY codigo, producto, presentacion NULLS FIRST, tipo_produccion
)
SELECT
    snapshot_row_id, fecha_corte, anio_mes, trimestre, semana,
    cliente_key, customers.cliente,
    products.*,
    ubicacion_key, slots.camara, camara_orden, es_operativa,
    toneladas, cantidad_cajas, pallets
FROM fact_history
LEFT JOIN {{dim_date}} ON fecha = fecha_corte
LEFT JOIN customers USING (cliente_key)
LEFT JOIN products USING (producto_key)
LEFT JOIN {{dim_location}} AS slots USING (ubicacion_key)
