SELECT source_system, order_id_source, order_date, ship_date,
       CAST(trunc((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) AS BIGINT) AS delay_days
FROM silver_orders
WHERE order_date IS NOT NULL AND ship_date IS NOT NULL
  AND trunc((epoch_us(ship_date) - epoch_us(order_date)) / 86400000000.0) > 20
