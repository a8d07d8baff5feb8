WITH loaded AS {{incremental_load}},
earlier AS (SELECT * EXCLUDE (uses) FROM {{dimension_members}}),
later AS (
    WITH fact_history AS (SELECT * FROM loaded)
    SELECT * EXCLUDE (uses) FROM {{dimension_members}}
)
SELECT *, 'KEPT' AS change FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT *, 'ADDED' FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'REMOVED' FROM (FROM earlier EXCEPT FROM later)
