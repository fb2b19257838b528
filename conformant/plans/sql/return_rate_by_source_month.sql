SELECT source_system, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(returned)::BIGINT AS n_lines, count(*) FILTER (WHERE returned)::BIGINT AS n_returned,
       CASE WHEN count(returned) > 0 THEN count(*) FILTER (WHERE returned) / count(returned) END AS return_rate,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE returned), 0) AS DOUBLE) AS returned_amount_eur
FROM fact_lines
GROUP BY 1, 2, 3
