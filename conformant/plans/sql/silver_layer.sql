-- The five Silver tables over the raw shop feeds, for DuckDB. Query files in
-- this folder are appended to this WITH list.
WITH
ws AS (
    -- Surrounding white space: every character Python's str.isspace() accepts.
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
),
date_texts AS (
    SELECT 'ES' AS src, fecha_registro AS raw FROM customers_es
    UNION SELECT 'ES', fecha_baja FROM customers_es
    UNION SELECT 'ES', fecha_alta FROM customers_es
    UNION SELECT 'ES', fecha_pedido FROM orders_es
    UNION SELECT 'ES', fecha_envio FROM orders_es
    UNION SELECT 'UK', registration_date FROM customers_uk
    UNION SELECT 'UK', deactivation_date FROM customers_uk
    UNION SELECT 'UK', activation_date FROM customers_uk
    UNION SELECT 'UK', order_date FROM orders_uk
    UNION SELECT 'UK', ship_date FROM orders_uk
),
date_canon AS (
    SELECT src, raw, t,
        regexp_full_match(t, '(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?))?|([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})(?: ([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?))?)') AS ok,
        rtrim(regexp_replace(t, '^(?:([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?))?|([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})(?: ([0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?))?)$',
            CASE WHEN src = 'ES' THEN '\1\7-\2\6-\3\5 \4\8' ELSE '\1\7-\2\5-\3\6 \4\8' END)) AS canon
    FROM (SELECT src, raw, trim(raw, ws.c) AS t FROM date_texts CROSS JOIN ws WHERE raw IS NOT NULL)
),
parsed_dates AS (
    SELECT src, raw,
        CASE WHEN ok AND NOT starts_with(canon, '0000-')
                  AND coalesce(try_cast(regexp_extract(canon, ' ([0-9]{1,2}):', 1) AS INTEGER), 0) < 24
             THEN try_cast(canon AS TIMESTAMP) END AS parsed
    FROM date_canon
),
price_texts AS (
    SELECT 'ES' AS src, precio_unitario AS raw FROM products_es
    UNION SELECT 'ES', precio_unitario FROM order_items_es
    UNION SELECT 'UK', unit_price FROM products_uk
    UNION SELECT 'UK', unit_price FROM order_items_uk
),
parsed_prices AS (
    SELECT src, raw, local_value,
        round_even(local_value * (CASE WHEN src = 'ES' THEN 1.0 ELSE 1.15 END)::DOUBLE * 100, 0) / 100 AS eur_value
    FROM (
        SELECT src, raw,
            CASE WHEN regexp_full_match(plain, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)') THEN try_cast(plain AS DOUBLE) END AS local_value
        FROM (
            SELECT src, raw,
                CASE WHEN src = 'ES' THEN replace(replace(trim(raw, ws.c), '.', ''), ',', '.')
                     ELSE replace(trim(raw, ws.c), ',', '') END AS plain
            FROM price_texts CROSS JOIN ws WHERE raw IS NOT NULL
        )
    )
),
ship_vocab AS (
    SELECT * FROM (VALUES ('ES', 'estandar', 'SM001'), ('ES', 'express', 'SM002'), ('ES', 'recogida', 'SM003'),
                          ('UK', 'standard', 'SM001'), ('UK', 'express', 'SM002'), ('UK', 'pickup', 'SM003'))
        AS v(src, label, code)
),
silver_categories AS (
    SELECT trim(coalesce(e.codigo, u.code), ws.c) AS category_code,
           trim(coalesce(e.nombre, 'not_defined'), ws.c) AS category_name_es,
           trim(coalesce(u.name, 'not_defined'), ws.c) AS category_name_uk
    FROM categories_es e FULL OUTER JOIN categories_uk u ON e.codigo = u.code CROSS JOIN ws
),
silver_products AS (
    SELECT coalesce(e.codigo, u.code) AS product_code,
           coalesce(e.codigo_categoria, 'not_defined') AS category_code_es,
           trim(coalesce(e.nombre, 'not_defined'), ws.c) AS product_name_es,
           trim(coalesce(e.proveedor, 'not_defined'), ws.c) AS supplier_es,
           pe.local_value AS unit_price_es,
           coalesce(u.category_code, 'not_defined') AS category_code_uk,
           trim(coalesce(u.name, 'not_defined'), ws.c) AS product_name_uk,
           trim(coalesce(u.supplier, 'not_defined'), ws.c) AS supplier_uk,
           pu.local_value AS unit_price_uk
    FROM products_es e FULL OUTER JOIN products_uk u ON e.codigo = u.code
    CROSS JOIN ws
    LEFT JOIN parsed_prices pe ON pe.src = 'ES' AND pe.raw = e.precio_unitario
    LEFT JOIN parsed_prices pu ON pu.src = 'UK' AND pu.raw = u.unit_price
),
customers_common AS (
    SELECT 'ES' AS src, id_cliente AS customer_id, id_oficial AS gov_id, nombre AS customer_name, correo AS email,
           pais AS country, region, ciudad AS city, codigo_postal AS postal_code, direccion AS address,
           fecha_registro AS registration_date, fecha_baja AS deactivation_date, fecha_alta AS activation_date, loaded_at
    FROM customers_es
    UNION ALL
    SELECT 'UK', customer_id, gov_id, name, email, country, region, city, postal_code, address,
           registration_date, deactivation_date, activation_date, loaded_at
    FROM customers_uk
),
silver_customers AS (
    SELECT substr(sha1(unhex('00000000000000000000000000000001') || encode(c.src || ':' || CAST(c.customer_id AS VARCHAR))), 1, 12) AS global_customer_id,
           c.customer_id, c.gov_id, c.customer_name,
           lower(trim(c.email, ws.c)) AS email,
           CASE WHEN c.src = 'ES' THEN (CASE WHEN upper(trim(c.country, ws.c)) = 'SPAIN' THEN 'ES' ELSE upper(trim(c.country, ws.c)) END)
                ELSE c.country END AS country,
           c.region, c.city, c.postal_code, c.address,
           r.parsed AS registration_date,
           coalesce(d.parsed, TIMESTAMP '1700-01-01 00:00:00') AS deactivation_date,
           coalesce(a.parsed, TIMESTAMP '1700-01-01 00:00:00') AS activation_date,
           c.loaded_at
    FROM customers_common c CROSS JOIN ws
    LEFT JOIN parsed_dates r ON r.src = c.src AND r.raw = c.registration_date
    LEFT JOIN parsed_dates d ON d.src = c.src AND d.raw = c.deactivation_date
    LEFT JOIN parsed_dates a ON a.src = c.src AND a.raw = c.activation_date
),
orders_common AS (
    SELECT 'ES' AS src, id_pedido AS order_id_source, id_cliente AS customer_id_source, fecha_pedido AS order_date,
           fecha_envio AS ship_date, metodo_pago AS payment_type, estado_pedido AS status,
           metodo_envio AS delivery_method, loaded_at
    FROM orders_es
    UNION ALL
    SELECT 'UK', id, customer_id, order_date, ship_date, payment_type, status, delivery_method, loaded_at
    FROM orders_uk
),
silver_orders AS (
    SELECT substr(sha1(unhex('00000000000000000000000000000001') || encode(o.src || ':' || CAST(o.order_id_source AS VARCHAR))), 1, 12) AS global_order_id,
           substr(sha1(unhex('00000000000000000000000000000001') || encode(o.src || ':' || CAST(o.customer_id_source AS VARCHAR))), 1, 12) AS global_customer_id,
           o.order_id_source, o.customer_id_source,
           od.parsed AS order_date, sd.parsed AS ship_date,
           o.payment_type, o.status,
           lower(trim(o.delivery_method, ws.c)) AS delivery_method,
           o.src AS source_system,
           coalesce(v.code, 'not_defined') AS shipping_method_id,
           o.loaded_at
    FROM orders_common o CROSS JOIN ws
    LEFT JOIN parsed_dates od ON od.src = o.src AND od.raw = o.order_date
    LEFT JOIN parsed_dates sd ON sd.src = o.src AND sd.raw = o.ship_date
    LEFT JOIN ship_vocab v ON v.src = o.src AND v.label = lower(trim(o.delivery_method, ws.c))
),
items_common AS (
    SELECT 'ES' AS src, id_pedido AS order_id, codigo_producto AS product_code, cantidad AS quantity,
           precio_unitario AS unit_price, devuelto AS returned, record_no, loaded_at
    FROM order_items_es
    UNION ALL
    SELECT 'UK', order_id, product_code, quantity, unit_price, returned, record_no, loaded_at
    FROM order_items_uk
),
items_keyed AS (
    SELECT substr(sha1(unhex('00000000000000000000000000000001') || encode(i.src || ':' || CAST(i.order_id AS VARCHAR))), 1, 12) AS order_id,
           i.product_code, CAST(i.quantity AS INTEGER) AS quantity, p.local_value AS original_unit_price,
           i.returned, i.src AS source_system, p.eur_value AS unit_price_eur, i.record_no, i.loaded_at
    FROM items_common i
    LEFT JOIN parsed_prices p ON p.src = i.src AND p.raw = i.unit_price
),
silver_order_items AS (
    SELECT CAST(CASE WHEN order_id IS NOT NULL
                     THEN row_number() OVER (PARTITION BY order_id ORDER BY record_no) END AS INTEGER) AS line_number,
           order_id, product_code, quantity, original_unit_price, returned, source_system, unit_price_eur,
           record_no, loaded_at
    FROM items_keyed
),
fact_lines AS (
    -- Every Silver line joined to every Silver row of its order, with the line amount
    -- rounded half away from zero on the shortest decimal form of quantity x price.
    SELECT i.source_system, i.order_id AS global_order_id, i.product_code, i.quantity, i.unit_price_eur, i.returned,
           o.order_date, o.payment_type, o.status,
           round(CAST(CAST(i.quantity * i.unit_price_eur AS VARCHAR) AS DECIMAL(38, 10)), 2) AS amount_eur,
           CASE WHEN CAST(o.order_date AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
                THEN CAST(o.order_date AS DATE) END AS order_day
    FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.global_order_id
)
