SELECT
    fecha_corte,
    almacen_grupo,
    producto,
    tipo_produccion,
    estado_producto,
    sum(tonnes)::DOUBLE AS toneladas,
    sum(boxes)::BIGINT AS cantidad_cajas,
    sum(pallets)::BIGINT AS pallets,
    count(DISTINCT cliente_key) AS customers
FROM {{measured_pallets}}
GROUP BY fecha_corte, CUBE (almacen_grupo, producto, tipo_produccion, estado_producto)
