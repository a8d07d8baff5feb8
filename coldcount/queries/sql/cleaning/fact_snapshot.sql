WITH numbered AS (
    SELECT *, 1 + row_number() OVER (PARTITION BY source_file ORDER BY sheet_row) AS source_row_num
    FROM {{clean_inventory}}
)
SELECT
    numbered.* EXCLUDE (source_file, sheet_row, source_row_num),
    strftime(fecha_corte, '%Y%m%d') AS fecha_key,
    upper(cliente) AS cliente_key,
    upper(codigo) AS producto_key,
    ubicacion_key,
    almacen_grupo,
    tipo_ubicacion,
    1::BIGINT AS pallets,
    source_file,
    source_row_num,
    sha1(fecha_corte || '|' || source_file || '|' || source_row_num) AS snapshot_row_id
FROM numbered
JOIN {{parse_locations}} USING (source_file, sheet_row)
JOIN {{classify_warehouses}} USING (source_file, sheet_row)
