SELECT o.source_system, c.region, o.shipping_method_id, count(*)::BIGINT AS n_orders,
       avg(date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE))) AS avg_lead_days,
       CASE WHEN o.shipping_method_id <> 'not_defined' THEN
            count(*) FILTER (date_diff('day', CAST(o.order_date AS DATE), CAST(o.ship_date AS DATE))
                             > CASE o.shipping_method_id WHEN 'SM001' THEN 5 WHEN 'SM002' THEN 2 ELSE 0 END) END AS n_late
FROM (SELECT * FROM silver_orders WHERE global_order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY global_order_id ORDER BY loaded_at DESC NULLS LAST, ship_date DESC NULLS LAST,
          order_date DESC NULLS LAST, shipping_method_id DESC NULLS LAST, global_customer_id DESC NULLS LAST) = 1) o
LEFT JOIN (SELECT global_customer_id, region FROM silver_customers WHERE global_customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY global_customer_id ORDER BY loaded_at DESC NULLS LAST, region DESC NULLS LAST) = 1) c
  ON c.global_customer_id = o.global_customer_id
WHERE o.order_date IS NOT NULL AND o.ship_date IS NOT NULL
GROUP BY o.source_system, c.region, o.shipping_method_id
