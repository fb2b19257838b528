SELECT source_system, strftime(loaded_at, '%Y-%m') AS landing_month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE lag_days > 30)::BIGINT AS n_late, max(lag_days)::BIGINT AS max_lag_days
FROM (SELECT source_system, loaded_at,
             trunc((epoch_us(loaded_at) - epoch_us(order_date)) / 86400000000.0) AS lag_days
      FROM silver_orders WHERE order_date IS NOT NULL)
GROUP BY 1, 2
