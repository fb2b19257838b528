SELECT source_system, key_name, key_value, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct_rows
FROM (
    SELECT 'ES' AS source_system, 'category_code' AS key_name, codigo AS key_value, n
    FROM (SELECT *, count(*) AS n FROM categories_es GROUP BY ALL)
    UNION ALL SELECT 'UK', 'category_code', code, n FROM (SELECT *, count(*) AS n FROM categories_uk GROUP BY ALL)
    UNION ALL SELECT 'ES', 'product_code', codigo, n FROM (SELECT *, count(*) AS n FROM products_es GROUP BY ALL)
    UNION ALL SELECT 'UK', 'product_code', code, n FROM (SELECT *, count(*) AS n FROM products_uk GROUP BY ALL)
    UNION ALL SELECT 'ES', 'customer_id', CAST(id_cliente AS VARCHAR), n FROM (SELECT *, count(*) AS n FROM customers_es GROUP BY ALL)
    UNION ALL SELECT 'UK', 'customer_id', CAST(customer_id AS VARCHAR), n FROM (SELECT *, count(*) AS n FROM customers_uk GROUP BY ALL)
    UNION ALL SELECT 'ES', 'gov_id', id_oficial, n FROM (SELECT *, count(*) AS n FROM customers_es GROUP BY ALL)
    UNION ALL SELECT 'UK', 'gov_id', gov_id, n FROM (SELECT *, count(*) AS n FROM customers_uk GROUP BY ALL)
    UNION ALL SELECT 'ES', 'order_id', CAST(id_pedido AS VARCHAR), n FROM (SELECT *, count(*) AS n FROM orders_es GROUP BY ALL)
    UNION ALL SELECT 'UK', 'order_id', CAST(id AS VARCHAR), n FROM (SELECT *, count(*) AS n FROM orders_uk GROUP BY ALL)
)
GROUP BY 1, 2, 3
HAVING sum(n) >= 2
