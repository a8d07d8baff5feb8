WITH current_slots AS (
    SELECT
        *,
        count(*) FILTER (taken) OVER (PARTITION BY camara, rack, nivel ORDER BY posicion) AS passed
    FROM (
        SELECT
            *,
            ubicacion_key IN (
                SELECT ubicacion_key FROM {{daily_slots}}
                WHERE taken AND fecha_corte = (SELECT max(fecha_corte) FROM fact_history)
            ) AS taken
        FROM {{dim_location}}
        WHERE es_operativa = 1
    )
)
SELECT
    camara,
    rack,
    nivel,
    min(posicion) AS first_posicion,
    max(posicion) AS last_posicion,
    count(*) AS slots
FROM current_slots
WHERE NOT taken
GROUP BY camara, rack, nivel, passed
