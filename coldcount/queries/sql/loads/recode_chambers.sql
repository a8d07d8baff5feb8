WITH affected AS (
    SELECT *, rack >= 0 AND nivel >= 0 AND posicion >= 0 AS in_slot
    FROM fact_history
    WHERE 'CÁMARA ' || camara IN (SELECT camara FROM chamber_capacity)
)
SELECT
    snapshot_row_id,
    fecha_corte,
    camara AS old_camara,
    'CÁMARA ' || camara AS camara,
    if(in_slot, printf('CAM%s-R%03d-N%02d-P%02d', camara, rack, nivel, posicion), ubicacion_key)
        AS ubicacion_key,
    if(in_slot, 'POSICION', tipo_ubicacion) AS tipo_ubicacion
FROM affected
