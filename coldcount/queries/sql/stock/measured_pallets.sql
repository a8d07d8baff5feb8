-- The history with exact tonnes, and with null measures as 0.
SELECT *, coalesce(toneladas, 0)::DECIMAL(18, 2) AS tonnes, coalesce(cantidad_cajas, 0) AS boxes
FROM fact_history
