-- The rows with a lot date that is two different real dates in the two orders.
SELECT DISTINCT source_file, sheet_row
FROM {{date_cells}}
WHERE column_name <> 'raw_updated' AND day_first <> month_first
