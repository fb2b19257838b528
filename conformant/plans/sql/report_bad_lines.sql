SELECT count(*)::BIGINT AS bad_lines FROM silver_order_items
WHERE unit_price_eur IS NULL OR unit_price_eur <= 0 OR quantity IS NULL OR quantity <= 0 OR quantity > 15
