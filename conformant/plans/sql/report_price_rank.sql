SELECT product_code, category_code_es AS category, coalesce(unit_price_es, unit_price_uk) AS unit_price_local,
       dense_rank() OVER (PARTITION BY coalesce(category_code_es, category_code_uk) ORDER BY unit_price_es DESC)::BIGINT AS price_rank
FROM silver_products
WHERE unit_price_es IS NOT NULL
ORDER BY category, price_rank, product_code
