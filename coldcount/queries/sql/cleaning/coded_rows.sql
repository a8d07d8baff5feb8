-- The stripped rows that name a product.
SELECT * FROM {{stripped_rows}} WHERE raw_code NOT IN ('', 'nan', 'None')
