WITH updates AS (
    SELECT *, count(*) OVER (PARTITION BY source_file, value) AS times
    FROM {{date_cells}}
    WHERE column_name = 'raw_updated' AND value IS NOT NULL
)
SELECT
    source_file,
    fecha_corte,
    first(value ORDER BY times DESC, value) AS usual_date,
    count(*) FILTER (value <> fecha_corte) AS rows_on_other_dates,
    count(*) FILTER (sheet_row = dating_row AND day_first <> month_first) > 0 AS ambiguous,
    (arrived_at::DATE - fecha_corte)::INTEGER AS arrival_lag_days
FROM {{cutoff_date}} JOIN updates USING (source_file) JOIN report_files USING (source_file)
GROUP BY source_file, fecha_corte, arrived_at
