SELECT count(*)::BIGINT AS bad_prices FROM silver_products
WHERE unit_price_es IS NULL OR unit_price_es <= 0 OR unit_price_uk IS NULL OR unit_price_uk <= 0
