WITH typed AS (
    SELECT
        source_file,
        sheet_row,
        regexp_replace(string_split(raw_location, ',')[1], '[\s\v\x85\pZ]+$', '') AS piece
    FROM {{stripped_rows}}
),
named AS (
    SELECT
        *,
        CASE
            WHEN piece IN ('01', '02', '03') THEN 'CÁMARA ' || piece
            WHEN piece IN ('RECEPCION', 'Recepcion') THEN 'RECEPCIÓN'
            ELSE piece
        END AS camara,
        regexp_replace(
            replace(upper(camara), 'CÁMARA', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ) AS number
    FROM typed
)
SELECT
    source_file,
    sheet_row,
    camara,
    rack,
    nivel,
    posicion,
    CASE WHEN upper(camara) LIKE 'CÁMARA%' AND rack >= 0 AND nivel >= 0 AND posicion >= 0 THEN
        'CAM' || repeat('0', 2 - length(number)) || number
        || printf('-R%03d-N%02d-P%02d', rack, nivel, posicion)
    END AS ubicacion_key
FROM named JOIN {{whole_numbers}} USING (source_file, sheet_row)
