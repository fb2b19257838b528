SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY global_order_id
        ORDER BY loaded_at DESC, global_customer_id DESC NULLS LAST, order_id_source DESC NULLS LAST,
                 customer_id_source DESC NULLS LAST, order_date DESC NULLS LAST, ship_date DESC NULLS LAST,
                 payment_type DESC NULLS LAST, status DESC NULLS LAST, delivery_method DESC NULLS LAST,
                 source_system DESC NULLS LAST, shipping_method_id DESC NULLS LAST) AS rn
    FROM silver_orders
    WHERE global_order_id IS NOT NULL
)
WHERE rn = 1
