SELECT
    snapshot_row_id, fecha_corte, producto, ubicacion_key, producto_key, lote, cantidad_cajas,
    count(*) OVER stratum / ceil(count(*) OVER stratum / 20) AS sample_weight
FROM fact_history
WHERE almacen_grupo = 'ZORVALIN' AND tipo_ubicacion = 'POSICION'
WINDOW stratum AS (PARTITION BY fecha_corte, producto)
QUALIFY row_number() OVER (stratum ORDER BY snapshot_row_id) <= ceil(count(*) OVER stratum / 20)
