SELECT
    outcomes.*,
    coalesce(seen.n, 0) AS rows_seen,
    coalesce(negative.n, 0) AS negative_cells,
    coalesce(fractional.n, 0) AS fractional_cells
FROM {{file_outcomes}} AS outcomes
LEFT JOIN (SELECT source_file, count(*) AS n FROM report_rows GROUP BY ALL) AS seen
    USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM {{negative_cells}} GROUP BY ALL) AS negative
    USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n FROM {{fractional_cells}} GROUP BY ALL) AS fractional
    USING (source_file)
