-- Each file's outcome, with the rows and boxes that it holds if it is accepted.
SELECT source_file, estado, reason, fecha_corte, pallets, boxes
FROM {{file_outcomes}}
LEFT JOIN (
    SELECT source_file, count(*) AS pallets, coalesce(sum(cantidad_cajas), 0)::BIGINT AS boxes
    FROM {{clean_inventory}}
    GROUP BY ALL
) USING (source_file)
