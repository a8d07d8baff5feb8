WITH RECURSIVE described AS (
    SELECT DISTINCT producto_key, producto, upper(presentacion) AS pack, tipo_produccion
    FROM fact_history
    WHERE presentacion <> ''
),
links AS (
    SELECT DISTINCT a.producto_key AS here, b.producto_key AS there
    FROM described AS a JOIN described AS b USING (producto, pack, tipo_produccion)
),
reach (producto_key, other) AS (
    SELECT DISTINCT producto_key, producto_key FROM fact_history
    UNION
    SELECT producto_key, there FROM reach JOIN links ON here = other
)
SELECT producto_key, min(other) AS group_key, count(*) AS group_size FROM reach GROUP BY ALL
