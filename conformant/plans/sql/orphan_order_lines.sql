SELECT i.source_system, i.order_id, i.line_number, i.product_code, i.record_no
FROM silver_order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.global_order_id = i.order_id)
