WITH weighed AS (
    SELECT
        snapshot_row_id,
        fecha_corte,
        producto_key,
        (tonnes * 100)::BIGINT * 10000 // cantidad_cajas AS grams_per_box
    FROM {{measured_pallets}}
    WHERE cantidad_cajas > 0 AND toneladas > 0
),
medians AS (
    SELECT producto_key, list_sort(list(grams_per_box))[(count(*) + 1) // 2] AS usual_grams
    FROM weighed
    GROUP BY producto_key
)
SELECT weighed.*, usual_grams, if(grams_per_box > usual_grams, 'HEAVY', 'LIGHT') AS finding
FROM weighed JOIN medians USING (producto_key)
WHERE grams_per_box > 3 * usual_grams OR 3 * grams_per_box < usual_grams
