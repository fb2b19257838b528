SELECT 'orders' AS table_name, count(*)::BIGINT AS row_count FROM silver_orders
UNION ALL SELECT 'order_items', count(*)::BIGINT FROM silver_order_items
UNION ALL SELECT 'products', count(*)::BIGINT FROM silver_products
UNION ALL SELECT 'categories', count(*)::BIGINT FROM silver_categories
UNION ALL SELECT 'customers', count(*)::BIGINT FROM silver_customers
