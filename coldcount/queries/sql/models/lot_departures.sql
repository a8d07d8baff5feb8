-- What became of each lot observed since the split date, without any prediction.
WITH lots AS (
    SELECT fecha_corte, producto_key, lote, sum(pallets)::BIGINT AS pallets
    FROM fact_history
    WHERE lote <> ''
    GROUP BY ALL
),
outcomes AS (SELECT DISTINCT fecha_corte AS outcome_date FROM fact_history)
SELECT seen.*, CASE WHEN outcome_date IS NOT NULL THEN later.pallets IS NULL END AS departed
FROM lots AS seen
ASOF LEFT JOIN outcomes ON seen.fecha_corte + 14 <= outcome_date
LEFT JOIN lots AS later
    ON later.fecha_corte = outcome_date
    AND later.producto_key = seen.producto_key
    AND later.lote = seen.lote
WHERE seen.fecha_corte >= '2026-01-15'
