SELECT round(avg(d), 2) AS avg_lead_time_days, min(d)::BIGINT AS min_days, max(d)::BIGINT AS max_days
FROM (SELECT CAST(ship_date AS DATE) - CAST(order_date AS DATE) AS d FROM silver_orders
      WHERE order_date IS NOT NULL AND ship_date IS NOT NULL)
