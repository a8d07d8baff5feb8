SELECT
    source_file,
    sheet_row,
    fecha_corte,
    raw_company AS cliente,
    almacen,
    estado_producto,
    camara,
    rack,
    nivel,
    posicion,
    raw_code AS codigo,
    cantidad_cajas,
    toneladas,
    raw_lot AS lote,
    fecha_fabricacion,
    fecha_caducidad,
    producto,
    presentacion,
    tipo_produccion
FROM {{coded_rows}}
JOIN {{file_outcomes}} USING (source_file)
JOIN {{classify_warehouses}} USING (source_file, sheet_row)
JOIN {{parse_locations}} USING (source_file, sheet_row)
JOIN {{parse_measures}} USING (source_file, sheet_row)
JOIN {{parse_lot_dates}} USING (source_file, sheet_row)
JOIN (
    SELECT source_file, sheet_row, producto, presentacion, tipo_produccion
    FROM report_rows AS r
    JOIN {{classify_products}} AS p ON r.raw_product IS NOT DISTINCT FROM p.raw_product
) USING (source_file, sheet_row)
WHERE estado = 'PROCESADO'
