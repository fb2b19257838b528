SELECT source_system,
       CAST(year(order_day) * 10000 + month(order_day) * 100 + day(order_day) AS INTEGER) AS date_sk_order,
       order_day AS date, dayofweek(order_day) IN (0, 6) AS is_weekend,
       count(DISTINCT global_order_id)::BIGINT AS n_orders, count(*)::BIGINT AS n_lines,
       CAST(sum(amount_eur) AS DOUBLE) AS gross_amount_eur
FROM fact_lines
GROUP BY 1, 2, 3, 4
