SELECT rule, scope, severity, CAST(violations AS BIGINT) AS violations
FROM (
    SELECT 'required_columns' AS rule, 'ES' AS scope, 'error' AS severity,
           (SELECT count(*) FROM (VALUES
                ('categories_es', 'codigo'), ('categories_es', 'nombre'),
                ('products_es', 'codigo'), ('products_es', 'codigo_categoria'), ('products_es', 'nombre'),
                ('products_es', 'proveedor'), ('products_es', 'precio_unitario'),
                ('customers_es', 'id_cliente'), ('customers_es', 'id_oficial'), ('customers_es', 'nombre'),
                ('customers_es', 'correo'), ('customers_es', 'pais'), ('customers_es', 'region'),
                ('customers_es', 'ciudad'), ('customers_es', 'codigo_postal'), ('customers_es', 'direccion'),
                ('customers_es', 'fecha_registro'), ('customers_es', 'fecha_baja'), ('customers_es', 'fecha_alta'),
                ('orders_es', 'id_pedido'), ('orders_es', 'id_cliente'), ('orders_es', 'fecha_pedido'),
                ('orders_es', 'fecha_envio'), ('orders_es', 'metodo_pago'), ('orders_es', 'estado_pedido'),
                ('orders_es', 'metodo_envio'),
                ('order_items_es', 'id_pedido'), ('order_items_es', 'codigo_producto'), ('order_items_es', 'cantidad'),
                ('order_items_es', 'precio_unitario'), ('order_items_es', 'devuelto')) AS r(feed, col)
            WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                              WHERE c.table_name = r.feed AND c.column_name = r.col)) AS violations
    UNION ALL
    SELECT 'required_columns', 'UK', 'error',
           (SELECT count(*) FROM (VALUES
                ('categories_uk', 'code'), ('categories_uk', 'name'),
                ('products_uk', 'code'), ('products_uk', 'category_code'), ('products_uk', 'name'),
                ('products_uk', 'supplier'), ('products_uk', 'unit_price'),
                ('customers_uk', 'customer_id'), ('customers_uk', 'gov_id'), ('customers_uk', 'name'),
                ('customers_uk', 'email'), ('customers_uk', 'country'), ('customers_uk', 'region'),
                ('customers_uk', 'city'), ('customers_uk', 'postal_code'), ('customers_uk', 'address'),
                ('customers_uk', 'registration_date'), ('customers_uk', 'deactivation_date'),
                ('customers_uk', 'activation_date'),
                ('orders_uk', 'id'), ('orders_uk', 'customer_id'), ('orders_uk', 'order_date'),
                ('orders_uk', 'ship_date'), ('orders_uk', 'payment_type'), ('orders_uk', 'status'),
                ('orders_uk', 'delivery_method'),
                ('order_items_uk', 'order_id'), ('order_items_uk', 'product_code'), ('order_items_uk', 'quantity'),
                ('order_items_uk', 'unit_price'), ('order_items_uk', 'returned')) AS r(feed, col)
            WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns c
                              WHERE c.table_name = r.feed AND c.column_name = r.col))
    UNION ALL SELECT 'category_code_format', 'ES', 'error',
        (SELECT count(*) FROM categories_es WHERE codigo IS NULL OR NOT regexp_full_match(codigo, 'C[0-9]{3}'))
    UNION ALL SELECT 'category_code_format', 'UK', 'error',
        (SELECT count(*) FROM categories_uk WHERE code IS NULL OR NOT regexp_full_match(code, 'C[0-9]{3}'))
    UNION ALL SELECT 'product_code_format', 'ES', 'error',
        (SELECT count(*) FROM products_es WHERE codigo IS NULL OR NOT regexp_full_match(codigo, 'P[0-9]{5}'))
    UNION ALL SELECT 'product_code_format', 'UK', 'error',
        (SELECT count(*) FROM products_uk WHERE code IS NULL OR NOT regexp_full_match(code, 'P[0-9]{5}'))
    UNION ALL SELECT 'gov_id_format', 'ES', 'error',
        (SELECT count(*) FROM customers_es
         WHERE id_oficial IS NULL OR NOT regexp_full_match(id_oficial, '[0-9]{8}[A-Z]|[A-Z]{2}[0-9]{6}[A-Z]'))
    UNION ALL SELECT 'gov_id_format', 'UK', 'error',
        (SELECT count(*) FROM customers_uk
         WHERE gov_id IS NULL OR NOT regexp_full_match(gov_id, '[0-9]{8}[A-Z]|[A-Z]{2}[0-9]{6}[A-Z]'))
    UNION ALL SELECT 'category_code_unique', 'ES', 'error',
        (SELECT count(*) FROM (SELECT codigo FROM categories_es GROUP BY codigo HAVING count(*) > 1))
    UNION ALL SELECT 'category_code_unique', 'UK', 'error',
        (SELECT count(*) FROM (SELECT code FROM categories_uk GROUP BY code HAVING count(*) > 1))
    UNION ALL SELECT 'product_code_unique', 'ES', 'error',
        (SELECT count(*) FROM (SELECT codigo FROM products_es GROUP BY codigo HAVING count(*) > 1))
    UNION ALL SELECT 'product_code_unique', 'UK', 'error',
        (SELECT count(*) FROM (SELECT code FROM products_uk GROUP BY code HAVING count(*) > 1))
    UNION ALL SELECT 'customer_id_unique', 'ES', 'error',
        (SELECT count(*) FROM (SELECT id_cliente FROM customers_es GROUP BY id_cliente HAVING count(*) > 1))
    UNION ALL SELECT 'customer_id_unique', 'UK', 'error',
        (SELECT count(*) FROM (SELECT customer_id FROM customers_uk GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL SELECT 'gov_id_unique', 'ES', 'error',
        (SELECT count(*) FROM (SELECT id_oficial FROM customers_es GROUP BY id_oficial HAVING count(*) > 1))
    UNION ALL SELECT 'gov_id_unique', 'UK', 'error',
        (SELECT count(*) FROM (SELECT gov_id FROM customers_uk GROUP BY gov_id HAVING count(*) > 1))
    UNION ALL SELECT 'order_id_unique', 'ES', 'error',
        (SELECT count(*) FROM (SELECT id_pedido FROM orders_es GROUP BY id_pedido HAVING count(*) > 1))
    UNION ALL SELECT 'order_id_unique', 'UK', 'error',
        (SELECT count(*) FROM (SELECT id FROM orders_uk GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'order_before_ship', s, 'error',
        (SELECT count(*) FROM silver_orders WHERE source_system = s AND order_date > ship_date)
    FROM (VALUES ('ES'), ('UK')) AS v(s)
    UNION ALL SELECT 'ship_delay', s, 'warning',
        (SELECT count(*) FROM silver_orders
         WHERE source_system = s AND trunc((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) > 20)
    FROM (VALUES ('ES'), ('UK')) AS v(s)
    UNION ALL SELECT 'category_code_unique', 'ALL', 'error',
        (SELECT count(*) FROM (SELECT category_code FROM silver_categories GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'product_code_unique', 'ALL', 'error',
        (SELECT count(*) FROM (SELECT product_code FROM silver_products GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'global_customer_id_unique', 'ALL', 'error',
        (SELECT count(*) FROM (SELECT global_customer_id FROM silver_customers GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'global_order_id_unique', 'ALL', 'error',
        (SELECT count(*) FROM (SELECT global_order_id FROM silver_orders GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'line_key_unique', 'ALL', 'error',
        (SELECT count(*) FROM (SELECT order_id, line_number FROM silver_order_items GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'quantity_present', 'ALL', 'error',
        (SELECT count(*) FROM silver_order_items WHERE quantity IS NULL)
)
