WITH measured AS (
    SELECT
        source_file,
        sheet_row,
        max(value) FILTER (column_order = 1) AS quantity,
        max(value) FILTER (column_order = 2) AS kg
    FROM {{number_cells}}
    GROUP BY ALL
)
SELECT measured.*, cantidad_cajas, round_even(kg / 1000 * 100, 0) / 100 + 0.0 AS toneladas
FROM measured JOIN {{whole_numbers}} USING (source_file, sheet_row)
