WITH files AS (
    SELECT
        *,
        CASE WHEN arrived_at < '2026-04-01' THEN 1 WHEN arrived_at < '2026-06-01' THEN 2 ELSE 3 END
            AS first_run
    FROM report_files JOIN {{file_outcomes}} USING (source_file)
),
attempts AS (
    SELECT
        unnest(generate_series(first_run, if(estado = 'PROCESADO', first_run, 3)))::INTEGER
            AS run_number,
        source_file,
        estado,
        fecha_corte
    FROM files
),
coded AS (SELECT source_file, count(*) AS coded_rows FROM {{coded_rows}} GROUP BY ALL)
SELECT
    attempts.*,
    if(estado = 'PROCESADO' AND row_number() OVER latest = 1, coded_rows, 0) AS rows_in_warehouse
FROM attempts LEFT JOIN coded USING (source_file)
WINDOW latest AS (
    PARTITION BY estado, fecha_corte
    ORDER BY run_number DESC, lower(source_file) DESC, source_file DESC
)
