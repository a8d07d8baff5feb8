WITH attempts AS (
    SELECT
        *,
        min(attempted_at) FILTER (estado = 'PROCESADO') OVER (PARTITION BY archivo_original)
            AS loaded_at
    FROM {{timed_attempts}}
    WHERE archivo_original <> ''
)
SELECT
    archivo_original,
    count(*) AS attempts,
    count(*) FILTER (estado = 'ERROR_NEGATIVOS') AS blocked,
    min(fecha_procesamiento) AS first_attempt,
    min(fecha_procesamiento) FILTER (estado = 'PROCESADO') AS first_success,
    count(*) FILTER (loaded_at IS NULL OR attempted_at < loaded_at) AS failures_before_success,
    date_diff('second', min(attempted_at), min(loaded_at)) AS seconds_to_success
FROM attempts
GROUP BY archivo_original
