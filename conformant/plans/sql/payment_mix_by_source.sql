SELECT f.source_system, m.name AS payment_type_name, count(DISTINCT f.global_order_id)::BIGINT AS n_orders,
       CAST(sum(f.amount_eur) AS DOUBLE) AS gross_amount_eur,
       count(DISTINCT f.global_order_id) / any_value(s.shop_orders) AS order_share
FROM fact_lines f CROSS JOIN ws
LEFT JOIN (VALUES ('tarjeta', 'Credit Card'), ('card', 'Credit Card'), ('credit card', 'Credit Card'),
                  ('tarjeta de credito', 'Credit Card'), ('transferencia', 'Bank Transfer'),
                  ('bank transfer', 'Bank Transfer'), ('contra reembolso', 'Cash on Delivery'),
                  ('cash on delivery', 'Cash on Delivery')) AS m(alias, name)
  ON m.alias = lower(trim(f.payment_type, ws.c))
JOIN (SELECT source_system, count(DISTINCT global_order_id) AS shop_orders FROM fact_lines GROUP BY 1) s
  ON s.source_system = f.source_system
GROUP BY f.source_system, m.name
