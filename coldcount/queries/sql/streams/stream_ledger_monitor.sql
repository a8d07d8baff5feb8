WITH attempts AS (
    SELECT DISTINCT coalesce(archivo_original, '') AS name, estado, attempted_at
    FROM {{timed_attempts}}
),
windowed AS (
    SELECT estado, attempted_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM attempts
)
SELECT
    window_start,
    count(*) FILTER (estado = 'PROCESADO') AS loaded,
    count(*) FILTER (estado = 'ERROR_NEGATIVOS') AS blocked,
    count(*) FILTER (estado = 'ERROR') AS failed,
    (blocked + failed) / count(*) AS error_share
FROM windowed
GROUP BY window_start
