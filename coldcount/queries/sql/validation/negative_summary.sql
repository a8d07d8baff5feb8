WITH cells AS {{negative_cells}}
SELECT source_file, column_name, count(*) AS cells FROM cells GROUP BY ALL
UNION ALL
SELECT source_file, 'TOTAL', count(*) FROM cells GROUP BY source_file
