SELECT
    fecha_corte AS fecha,
    strftime(fecha, '%Y%m%d') AS fecha_key,
    year(fecha)::INTEGER AS anio,
    month(fecha)::INTEGER AS mes_numero,
    monthname(fecha) AS mes,
    strftime(fecha, '%Y-%m') AS anio_mes,
    'T' || quarter(fecha) AS trimestre,
    week(fecha)::INTEGER AS semana,
    day(fecha)::INTEGER AS dia
FROM {{snapshot_calendar}}
