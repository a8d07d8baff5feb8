-- The numbers that are whole and fit 64 bits, one column each.
SELECT
    source_file,
    sheet_row,
    max(whole) FILTER (column_order = 1) AS cantidad_cajas,
    max(whole) FILTER (column_order = 3) AS rack,
    max(whole) FILTER (column_order = 4) AS nivel,
    max(whole) FILTER (column_order = 5) AS posicion
FROM (
    SELECT *, CASE WHEN value = floor(value) THEN try_cast(value AS BIGINT) END AS whole
    FROM {{number_cells}}
)
GROUP BY ALL
