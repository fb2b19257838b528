SELECT source_system, order_id_source, order_date, ship_date FROM silver_orders WHERE order_date > ship_date
