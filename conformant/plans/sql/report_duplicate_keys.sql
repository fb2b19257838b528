SELECT 'orders' AS table_name, count(*)::BIGINT AS duplicate_count
FROM (SELECT global_order_id FROM silver_orders GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'order_items', count(*)::BIGINT
FROM (SELECT order_id, line_number FROM silver_order_items GROUP BY 1, 2 HAVING count(*) > 1)
UNION ALL SELECT 'products', count(*)::BIGINT
FROM (SELECT product_code FROM silver_products GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'categories', count(*)::BIGINT
FROM (SELECT category_code FROM silver_categories GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'customers', count(*)::BIGINT
FROM (SELECT global_customer_id FROM silver_customers GROUP BY 1 HAVING count(*) > 1)
