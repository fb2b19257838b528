SELECT o.source_system, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST(sum(t.total) AS DOUBLE) AS gross_amount_eur
FROM silver_orders o
JOIN (SELECT order_id, sum(quantity * CAST(unit_price_eur AS DECIMAL(18, 2))) AS total
      FROM silver_order_items WHERE order_id IS NOT NULL GROUP BY order_id) t
  ON t.order_id = o.global_order_id
GROUP BY 1, 2
ORDER BY month NULLS LAST, source_system NULLS LAST
