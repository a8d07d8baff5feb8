WITH by_rack AS (SELECT *, unnest(generate_series(1, racks)) AS rack FROM chamber_capacity),
by_level AS (SELECT *, unnest(generate_series(1, niveles)) AS nivel FROM by_rack),
by_slot AS (SELECT *, unnest(generate_series(1, posiciones)) AS posicion FROM by_level)
SELECT
    printf('CAM%s-R%03d-N%02d-P%02d', replace(camara, 'CÁMARA ', ''), rack, nivel, posicion)
        AS ubicacion_key,
    'ZORVALIN' AS almacen,
    camara,
    rack,
    nivel,
    posicion,
    camara_orden,
    es_operativa,
    es_estructural
FROM by_slot
