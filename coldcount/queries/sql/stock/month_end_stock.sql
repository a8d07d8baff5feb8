WITH levels AS (
    SELECT
        strftime(fecha_corte, '%Y-%m') AS anio_mes,
        fecha_corte,
        cliente_key,
        producto,
        sum(tonnes) AS level
    FROM {{measured_pallets}}
    GROUP BY ALL
),
months AS (
    SELECT anio_mes, max(fecha) AS closing_date, count(*) AS snapshots
    FROM {{dim_date}}
    GROUP BY ALL
)
SELECT
    anio_mes,
    cliente_key,
    producto,
    closing_date,
    sum(if(fecha_corte = closing_date, level, 0))::DOUBLE AS closing_toneladas,
    sum(level)::DOUBLE / snapshots AS average_toneladas,
    max(level)::DOUBLE AS peak_toneladas
FROM levels JOIN months USING (anio_mes)
GROUP BY anio_mes, cliente_key, producto, closing_date, snapshots
