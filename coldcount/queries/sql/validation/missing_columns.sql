WITH lacking AS (
    SELECT
        source_file,
        [
            title FOR title IN [
                'Fecha Actualización', 'Empresa', 'Almacén', 'Ubicación', 'Código', 'Cantidad',
                'Presentación', 'Lote', 'Fecha Caducidad', 'Fecha Fabricación', 'Producto'
            ]
            IF NOT coalesce(list_contains(header, title), false)
        ] AS titles
    FROM report_files
    WHERE read_error IS NULL
)
SELECT source_file, array_to_string(titles, ', ') AS missing, len(titles)::INTEGER AS missing_count
FROM lacking
WHERE len(titles) > 0
