WITH RECURSIVE customers AS (
    SELECT
        cliente_key,
        count(*) AS fact_rows,
        regexp_replace(translate(cliente_key, 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[^A-Z0-9]', '', 'g') AS plain
    FROM fact_history
    WHERE cliente_key IS NOT NULL
    GROUP BY cliente_key
),
links AS (
    SELECT a.cliente_key AS here, b.cliente_key AS there, b.fact_rows AS their_rows
    FROM customers AS a
    JOIN customers AS b
        ON (a.plain = b.plain AND a.plain <> '')
        OR (least(length(a.plain), length(b.plain)) >= 10 AND levenshtein(a.plain, b.plain) = 1)
),
reach (cliente_key, fact_rows, other, other_rows) AS (
    SELECT cliente_key, fact_rows, cliente_key, fact_rows FROM customers
    UNION
    SELECT cliente_key, fact_rows, there, their_rows FROM reach JOIN links ON here = other
)
SELECT
    cliente_key,
    fact_rows,
    first(other ORDER BY other_rows DESC, other) AS main_key,
    count(*) AS cluster_size
FROM reach
GROUP BY ALL
