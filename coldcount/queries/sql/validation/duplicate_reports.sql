WITH contents AS (
    SELECT
        source_file,
        list_sort(list([
            raw_updated, raw_company, raw_warehouse, raw_location, raw_code, raw_qty, raw_kg,
            raw_lot, raw_expiry, raw_made, raw_product
        ])) AS content,
        count(*) AS row_count
    FROM report_rows
    GROUP BY source_file
)
SELECT
    source_file,
    min(source_file) OVER same AS first_file,
    count(*) OVER same AS copies,
    row_count
FROM contents
WINDOW same AS (PARTITION BY content)
QUALIFY copies > 1
