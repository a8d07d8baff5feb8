SELECT DISTINCT cliente_key, cliente FROM fact_history
