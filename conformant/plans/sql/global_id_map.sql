SELECT source_system, source_id,
       substr(sha1(unhex('00000000000000000000000000000001') || encode(source_system || ':' || CAST(source_id AS VARCHAR))), 1, 12) AS global_id
FROM (
    SELECT 'ES' AS source_system, id_cliente AS source_id FROM customers_es
    UNION SELECT 'ES', id_cliente FROM orders_es
    UNION SELECT 'ES', id_pedido FROM orders_es
    UNION SELECT 'ES', id_pedido FROM order_items_es
    UNION SELECT 'UK', customer_id FROM customers_uk
    UNION SELECT 'UK', customer_id FROM orders_uk
    UNION SELECT 'UK', id FROM orders_uk
    UNION SELECT 'UK', order_id FROM order_items_uk
)
WHERE source_id IS NOT NULL
