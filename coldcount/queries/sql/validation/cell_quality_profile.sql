WITH cells AS (
    SELECT
        source_file,
        sheet_row,
        unnest(['raw_updated', 'raw_qty', 'raw_kg', 'raw_expiry', 'raw_made']) AS column_name,
        unnest([raw_updated, raw_qty, raw_kg, raw_expiry, raw_made]) AS cell
    FROM report_rows
),
readable AS (
    SELECT source_file, sheet_row, column_name, value IS NOT NULL AS ok FROM {{date_cells}}
    UNION ALL
    SELECT source_file, sheet_row, ['raw_qty', 'raw_kg'][column_order], value IS NOT NULL
    FROM {{number_cells}}
),
classified AS (
    SELECT
        *,
        regexp_full_match(coalesce(cell, ''), '[\s\v\x85\pZ]*') AS is_blank,
        count(*) OVER (PARTITION BY source_file, column_name, cell) AS times
    FROM cells JOIN readable USING (source_file, sheet_row, column_name)
)
SELECT
    source_file,
    column_name,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (ok) AS readable,
    count(*) FILTER (NOT ok AND NOT is_blank) AS unreadable,
    first(cell ORDER BY times DESC, cell) FILTER (NOT ok AND NOT is_blank) AS commonest_unreadable
FROM classified
GROUP BY ALL
