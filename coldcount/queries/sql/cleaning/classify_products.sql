WITH texts AS (
    SELECT raw_product, count(*) AS row_count FROM report_rows GROUP BY ALL
),
steps AS (
    SELECT
        *,
        coalesce(
            [
                family FOR family IN ['MANGO', 'PALTA', 'FRESA', 'PIÑA', 'MARACUYA', 'GRANADA']
                IF contains(upper(raw_product), family)
            ][1],
            'OTROS'
        ) AS producto,
        trim(regexp_replace(raw_product, '[\s\v\x85\pZ]', ' ', 'g')) AS stripped
    FROM texts
),
pieces AS (
    SELECT
        *,
        regexp_extract_all(
            regexp_replace(stripped, '(?i)^' || producto, ''), '[\pL\pM\p{Nd}\p{Pc}]+|.'
        ) AS words
    FROM steps
)
SELECT
    raw_product,
    producto,
    if(regexp_matches(upper(raw_product), 'ORG[AÁ]NICO'), 'ORGÁNICO', 'CONVENCIONAL')
        AS tipo_produccion,
    trim(regexp_replace(
        array_to_string(
            [word FOR word IN words IF upper(word) NOT IN ('ORGANICO', 'ORGÁNICO', 'CONVENCIONAL')],
            ''
        ),
        ' +', ' ', 'g'
    )) AS presentacion,
    row_count
FROM pieces
