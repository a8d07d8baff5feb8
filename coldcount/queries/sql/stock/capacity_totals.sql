SELECT
    camara,
    count(ubicacion_key) AS slots,
    count(ubicacion_key) FILTER (chamber_capacity.es_operativa = 1) AS operational_slots
FROM chamber_capacity LEFT JOIN {{dim_location}} USING (camara)
GROUP BY ROLLUP (camara)
