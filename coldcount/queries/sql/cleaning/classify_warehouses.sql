SELECT
    source_file,
    sheet_row,
    CASE
        WHEN upper(raw_warehouse) LIKE '%ZORVALIN%' THEN 'ZORVALIN'
        WHEN upper(raw_warehouse) LIKE '%MARBRUMA%' THEN 'MARBRUMA'
        WHEN upper(raw_warehouse) LIKE '%GELIDOR%' THEN 'GELIDOR FRIO'
        ELSE raw_warehouse
    END AS almacen,
    if(almacen = 'ZORVALIN' AND upper(raw_warehouse) LIKE '%REEMPAQUE%', 'REEMPAQUE', 'DISPONIBLE')
        AS estado_producto,
    if(almacen = 'ZORVALIN', 'ZORVALIN', 'EXTERNOS') AS almacen_grupo,
    CASE
        WHEN ubicacion_key IS NOT NULL THEN 'POSICION'
        WHEN upper(camara) = 'RECEPCIÓN' THEN 'RECEPCION'
        WHEN almacen_grupo = 'EXTERNOS' THEN 'EXTERNO'
        ELSE 'SIN_UBICACION'
    END AS tipo_ubicacion
FROM {{stripped_rows}} JOIN {{parse_locations}} USING (source_file, sheet_row)
