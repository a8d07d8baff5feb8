WITH first_run AS {{supplied_stock}},
corrected AS (
    SELECT * EXCLUDE (saved_at)
    FROM (SELECT * FROM report_rows UNION ALL BY NAME SELECT * FROM corrected_rows)
    QUALIFY row_number() OVER (
        PARTITION BY source_file, sheet_row ORDER BY saved_at DESC NULLS LAST
    ) = 1
),
second_run AS (
    WITH report_rows AS (SELECT * FROM corrected)
    SELECT * FROM {{supplied_stock}}
    WHERE source_file IN (SELECT source_file FROM first_run WHERE estado <> 'PROCESADO')
),
attempts AS (
    SELECT
        *,
        estado = 'PROCESADO' AND row_number() OVER (
            PARTITION BY estado, fecha_corte
            ORDER BY run_number DESC, lower(source_file) DESC, source_file DESC
        ) = 1 AS supplies
    FROM (SELECT 1 AS run_number, * FROM first_run UNION ALL SELECT 2, * FROM second_run)
)
SELECT
    * EXCLUDE (pallets, boxes, supplies),
    if(supplies, pallets, 0) AS rows_in_warehouse,
    if(supplies, boxes, 0) AS boxes_in_warehouse
FROM attempts
