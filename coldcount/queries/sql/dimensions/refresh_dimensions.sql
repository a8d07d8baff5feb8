SELECT dimension, member_key, count(*) AS member_rows
FROM (
    SELECT 'dim_cliente' AS dimension, cliente_key AS member_key FROM {{dim_customer}}
    UNION ALL SELECT 'dim_producto', producto_key FROM {{dim_product}}
    UNION ALL SELECT 'dim_fecha', fecha_key FROM {{dim_date}}
    UNION ALL SELECT 'dim_ubicacion', ubicacion_key FROM {{dim_location}}
)
GROUP BY ALL
