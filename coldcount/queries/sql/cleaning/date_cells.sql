-- The three dates of each row, one per line, in every reading that gives a real date.
WITH texts AS (
    SELECT
        source_file,
        sheet_row,
        unnest(['raw_updated', 'raw_expiry', 'raw_made']) AS column_name,
        regexp_replace(
            unnest([raw_updated, raw_expiry, raw_made]), ' ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?$', ''
        ) AS cell
    FROM {{stripped_rows}}
),
fields AS (
    SELECT
        *,
        [nullif(try_cast(n AS INTEGER), 0) FOR n IN regexp_split_to_array(cell, '[-/.]')] AS f,
        regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') AS year_first,
        regexp_full_match(cell, '\d\d?[-/.]\d\d?[-/.]\d{4}') AS year_last
    FROM texts
)
SELECT
    source_file,
    sheet_row,
    column_name,
    CASE WHEN year_first THEN try(make_date(f[1], f[2], f[3])) END AS iso,
    CASE WHEN year_last THEN try(make_date(f[3], f[2], f[1])) END AS day_first,
    CASE WHEN year_last THEN try(make_date(f[3], f[1], f[2])) END AS month_first,
    CASE column_name
        WHEN 'raw_updated' THEN coalesce(iso, month_first, day_first)
        ELSE coalesce(iso, day_first, month_first)
    END AS value
FROM fields
