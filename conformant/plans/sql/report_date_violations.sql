SELECT count(*)::BIGINT AS violations FROM silver_orders WHERE ship_date < order_date
