-- The customer and product members in one layout, with their numbers of fact rows.
SELECT
    'dim_producto' AS dimension,
    producto_key AS member_key,
    codigo AS member_name,
    producto,
    presentacion,
    tipo_produccion,
    count(*) AS uses
FROM fact_history
GROUP BY ALL
UNION ALL
SELECT 'dim_cliente', cliente_key, cliente, NULL, NULL, NULL, count(*)
FROM fact_history
GROUP BY cliente_key, cliente
