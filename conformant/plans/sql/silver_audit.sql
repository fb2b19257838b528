SELECT "check", subject, CAST(value AS DOUBLE) AS value,
       CASE WHEN expect_zero THEN CAST(value AS DOUBLE) = 0 END AS passed
FROM (
    SELECT 'row_count' AS "check", 'orders' AS subject, (SELECT count(*) FROM silver_orders) AS value, false AS expect_zero
    UNION ALL SELECT 'row_count', 'order_items', (SELECT count(*) FROM silver_order_items), false
    UNION ALL SELECT 'row_count', 'products', (SELECT count(*) FROM silver_products), false
    UNION ALL SELECT 'row_count', 'categories', (SELECT count(*) FROM silver_categories), false
    UNION ALL SELECT 'row_count', 'customers', (SELECT count(*) FROM silver_customers), false
    UNION ALL SELECT 'duplicate_keys', 'orders',
        (SELECT count(*) FROM (SELECT global_order_id FROM silver_orders GROUP BY 1 HAVING count(*) > 1)), true
    UNION ALL SELECT 'duplicate_keys', 'order_items',
        (SELECT count(*) FROM (SELECT order_id, line_number FROM silver_order_items GROUP BY 1, 2 HAVING count(*) > 1)), true
    UNION ALL SELECT 'duplicate_keys', 'products',
        (SELECT count(*) FROM (SELECT product_code FROM silver_products GROUP BY 1 HAVING count(*) > 1)), true
    UNION ALL SELECT 'duplicate_keys', 'categories',
        (SELECT count(*) FROM (SELECT category_code FROM silver_categories GROUP BY 1 HAVING count(*) > 1)), true
    UNION ALL SELECT 'duplicate_keys', 'customers',
        (SELECT count(*) FROM (SELECT global_customer_id FROM silver_customers GROUP BY 1 HAVING count(*) > 1)), true
    UNION ALL SELECT 'orphans', 'order_items_to_orders',
        (SELECT count(*) FROM silver_order_items i
         WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.global_order_id = i.order_id)), true
    UNION ALL SELECT 'orphans', 'orders_to_customers',
        (SELECT count(*) FROM silver_orders o
         WHERE o.global_customer_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.global_customer_id = o.global_customer_id)), true
    UNION ALL SELECT 'orphans', 'products_to_categories',
        (SELECT count(*) FROM silver_products p
         WHERE ((p.category_code_es IS NULL OR p.category_code_es <> 'not_defined')
                AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.category_code = p.category_code_es))
            OR ((p.category_code_uk IS NULL OR p.category_code_uk <> 'not_defined')
                AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.category_code = p.category_code_uk))), true
    UNION ALL SELECT 'date_violations', 'orders', (SELECT count(*) FROM silver_orders WHERE ship_date < order_date), true
    UNION ALL SELECT 'bad_prices', 'products',
        (SELECT count(*) FROM silver_products
         WHERE unit_price_es IS NULL OR unit_price_es <= 0 OR unit_price_uk IS NULL OR unit_price_uk <= 0), true
    UNION ALL SELECT 'bad_lines', 'order_items',
        (SELECT count(*) FROM silver_order_items
         WHERE unit_price_eur IS NULL OR unit_price_eur <= 0 OR quantity IS NULL OR quantity <= 0 OR quantity > 15), true
    UNION ALL SELECT 'lead_time_avg', 'orders',
        (SELECT round(avg(CAST(ship_date AS DATE) - CAST(order_date AS DATE)), 2) FROM silver_orders
         WHERE order_date IS NOT NULL AND ship_date IS NOT NULL), false
    UNION ALL SELECT 'lead_time_min', 'orders',
        (SELECT min(CAST(ship_date AS DATE) - CAST(order_date AS DATE)) FROM silver_orders
         WHERE order_date IS NOT NULL AND ship_date IS NOT NULL), false
    UNION ALL SELECT 'lead_time_max', 'orders',
        (SELECT max(CAST(ship_date AS DATE) - CAST(order_date AS DATE)) FROM silver_orders
         WHERE order_date IS NOT NULL AND ship_date IS NOT NULL), false
)
