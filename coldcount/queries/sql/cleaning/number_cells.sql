-- The five numbers of each row, one per line; null where unreadable.
WITH texts AS (
    SELECT
        source_file,
        sheet_row,
        unnest([1, 2, 3, 4, 5]) AS column_order,
        unnest(['Cantidad', 'Presentación', 'Rack', 'Nivel', 'Posición']) AS column_name,
        unnest(
            [
                regexp_replace(raw_qty, '[\s\v\x85\pZ]', '', 'g'),
                regexp_replace(raw_kg, '^[\s\v]+|[\s\v]+$', '', 'g')
            ] || [
                regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                FOR piece IN string_split(coalesce(raw_location, ''), ',')[2:4]
            ]
        ) AS cell
    FROM report_rows
)
SELECT
    * EXCLUDE (cell),
    CASE
        WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell AS DOUBLE))
            THEN try_cast(cell AS DOUBLE) + 0.0
    END AS value
FROM texts
