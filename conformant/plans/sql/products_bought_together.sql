, baskets AS (SELECT DISTINCT order_id, product_code FROM silver_order_items WHERE order_id IS NOT NULL AND product_code IS NOT NULL),
sold AS (SELECT product_code, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*)::BIGINT AS n_orders, any_value(sa.n) AS n_orders_a,
       any_value(sb.n) AS n_orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (any_value(sa.n) * any_value(sb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_code < b.product_code
JOIN sold sa ON sa.product_code = a.product_code JOIN sold sb ON sb.product_code = b.product_code
GROUP BY 1, 2
