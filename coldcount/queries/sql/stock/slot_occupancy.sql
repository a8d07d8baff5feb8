SELECT
    fecha_corte,
    camara,
    es_operativa,
    count(*) AS slots,
    count(*) FILTER (taken) AS occupied,
    slots - occupied AS free,
    occupied / slots AS occupied_share
FROM {{daily_slots}}
GROUP BY fecha_corte, camara, es_operativa
