SELECT i.source_system, i.product_code, count(*)::BIGINT AS n_lines, coalesce(sum(i.quantity), 0)::BIGINT AS total_quantity
FROM silver_order_items i
WHERE i.product_code IS NULL OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_code = i.product_code)
GROUP BY 1, 2
