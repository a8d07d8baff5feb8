WITH ages AS (
    SELECT
        fecha_corte,
        producto,
        list_sort(list((fecha_corte - fecha_fabricacion)::INTEGER)) AS ages,
        count(*) AS n
    FROM fact_history
    WHERE fecha_fabricacion <= fecha_corte
    GROUP BY fecha_corte, producto
)
SELECT
    fecha_corte,
    producto,
    n AS aged_pallets,
    ages[n] AS max_age,
    ages[(n * 50 + 99) // 100] AS age_p50,
    ages[(n * 90 + 99) // 100] AS age_p90,
    ages[(n * 99 + 99) // 100] AS age_p99
FROM ages
