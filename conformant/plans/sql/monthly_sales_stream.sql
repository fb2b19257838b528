SELECT source_system, CAST(year(order_day) AS INTEGER) AS order_year, CAST(month(order_day) AS INTEGER) AS order_month,
       count(*)::BIGINT AS n_lines, CAST(sum(amount_eur) AS DOUBLE) AS gross_amount_eur
FROM fact_lines
GROUP BY 1, 2, 3
