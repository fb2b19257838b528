SELECT 'order_items_to_orders' AS relation, count(*)::BIGINT AS orphan_count
FROM silver_order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.global_order_id = i.order_id)
UNION ALL
SELECT 'orders_to_customers', count(*)::BIGINT
FROM silver_orders o
WHERE o.global_customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.global_customer_id = o.global_customer_id)
UNION ALL
SELECT 'products_to_categories', count(*)::BIGINT
FROM silver_products p
WHERE ((p.category_code_es IS NULL OR p.category_code_es <> 'not_defined')
       AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.category_code = p.category_code_es))
   OR ((p.category_code_uk IS NULL OR p.category_code_uk <> 'not_defined')
       AND NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.category_code = p.category_code_uk))
