WITH clean AS {{clean_inventory}},
kept AS (
    SELECT
        source_file,
        count(*) AS kept_rows,
        count(*) - count(clean.cantidad_cajas) AS rows_without_boxes,
        count(*) - count(clean.toneladas) AS rows_without_weight,
        coalesce(fsum(kg), 0) AS kg,
        coalesce(sum(round(clean.toneladas * 100)), 0) / 100 AS toneladas
    FROM clean JOIN {{parse_measures}} USING (source_file, sheet_row)
    GROUP BY source_file
),
different AS (
    SELECT source_file, count(*) AS different_rows
    FROM (SELECT DISTINCT * EXCLUDE (sheet_row) FROM clean)
    GROUP BY ALL
)
SELECT
    source_file,
    raw_rows,
    kept_rows,
    raw_rows - kept_rows AS dropped_rows,
    kept_rows - different_rows AS repeated_rows,
    rows_without_boxes,
    rows_without_weight,
    kg,
    toneladas,
    round(toneladas * 1000 - kg, 3) AS rounding_kg
FROM kept
JOIN different USING (source_file)
JOIN (SELECT source_file, count(*) AS raw_rows FROM report_rows GROUP BY ALL) USING (source_file)
