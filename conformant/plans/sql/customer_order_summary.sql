SELECT c.global_customer_id, count(c.global_order_id)::BIGINT AS n_orders,
       coalesce(sum(l.n_lines), 0)::BIGINT AS n_lines,
       CAST(sum(l.amount) AS DOUBLE) AS gross_amount_eur,
       min(c.first_date) AS first_order_date, max(c.last_date) AS last_order_date,
       bool_or(k.global_customer_id IS NOT NULL) AS known_customer
FROM (SELECT global_customer_id, global_order_id, min(order_date) AS first_date, max(order_date) AS last_date
      FROM silver_orders WHERE global_customer_id IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN (SELECT order_id, count(*) AS n_lines,
                  sum(CAST(round(quantity * unit_price_eur, 2) AS DECIMAL(18, 2))) AS amount
           FROM silver_order_items WHERE order_id IS NOT NULL GROUP BY 1) l ON l.order_id = c.global_order_id
LEFT JOIN (SELECT DISTINCT global_customer_id FROM silver_customers) k ON k.global_customer_id = c.global_customer_id
GROUP BY c.global_customer_id
