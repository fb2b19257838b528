SELECT o.global_order_id, o.order_date, o.global_customer_id, c.loaded_at AS details_loaded_at,
       c.country, c.region, c.city, c.postal_code, c.address, c.email
FROM (SELECT * FROM silver_orders WHERE global_order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY global_order_id ORDER BY loaded_at DESC NULLS LAST, order_date DESC NULLS LAST,
          global_customer_id DESC NULLS LAST) = 1) o
LEFT JOIN silver_customers c ON c.global_customer_id = o.global_customer_id AND c.loaded_at <= o.order_date
QUALIFY row_number() OVER (PARTITION BY o.global_order_id ORDER BY c.loaded_at DESC NULLS LAST, c.country DESC NULLS LAST,
    c.region DESC NULLS LAST, c.city DESC NULLS LAST, c.postal_code DESC NULLS LAST, c.address DESC NULLS LAST, c.email DESC NULLS LAST) = 1
