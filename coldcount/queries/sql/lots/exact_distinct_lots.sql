-- The true counts behind the estimated distinct lots.
SELECT
    strftime(fecha_corte, '%Y-%m') AS anio_mes,
    producto,
    count(*) AS pallet_rows,
    count(DISTINCT (producto_key, lote)) AS lots
FROM fact_history
WHERE lote <> ''
GROUP BY CUBE (anio_mes, producto)
