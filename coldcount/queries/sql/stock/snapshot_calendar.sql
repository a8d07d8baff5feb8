-- The snapshot dates, numbered and with their neighbours.
SELECT
    fecha_corte,
    row_number() OVER by_date AS snapshot_number,
    lag(fecha_corte) OVER by_date AS previous_date,
    lead(fecha_corte) OVER by_date AS next_date
FROM (SELECT DISTINCT fecha_corte FROM fact_history)
WINDOW by_date AS (ORDER BY fecha_corte)
