SELECT DISTINCT producto_key, codigo, producto, presentacion, tipo_produccion FROM fact_history
