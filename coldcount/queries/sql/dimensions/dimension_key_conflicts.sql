SELECT
    dimension,
    member_key,
    count(*) AS variants,
    sum(uses)::BIGINT AS fact_rows,
    fact_rows - max(uses) AS minority_rows,
    fact_rows * (variants - 1) AS extra_rows
FROM {{dimension_members}}
WHERE member_key IS NOT NULL
GROUP BY dimension, member_key
HAVING variants > 1
