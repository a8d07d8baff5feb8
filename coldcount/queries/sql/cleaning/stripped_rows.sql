-- The raw rows without Unicode white space around their cells.
SELECT
    source_file,
    sheet_row,
    regexp_replace(COLUMNS('^raw_.*'), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
FROM report_rows
