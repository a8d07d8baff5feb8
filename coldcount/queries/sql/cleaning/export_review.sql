SELECT
    strftime(fecha_corte, 'inventario_%d-%m-%Y') AS export_name,
    row_number() OVER (PARTITION BY source_file ORDER BY sheet_row) AS record_number,
    * EXCLUDE (source_file, sheet_row) REPLACE (
        nullif(cliente, '') AS cliente,
        nullif(almacen, '') AS almacen,
        nullif(camara, '') AS camara,
        nullif(lote, '') AS lote,
        nullif(presentacion, '') AS presentacion
    )
FROM {{clean_inventory}}
WHERE source_file IN (SELECT source_file FROM {{latest_file_per_date}})
