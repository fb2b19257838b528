SELECT o.source_system, o.shipping_method_id, count(*)::BIGINT AS n_orders, s.sla_max_days::BIGINT AS sla_max_days,
       CASE WHEN s.sla_max_days IS NOT NULL THEN count(*) FILTER (WHERE o.d > s.sla_max_days) END::BIGINT AS n_late,
       CASE WHEN s.sla_max_days IS NOT NULL THEN count(*) FILTER (WHERE o.d > s.sla_max_days) / count(*) END AS late_share,
       avg(o.d) AS avg_lead_days
FROM (SELECT source_system, shipping_method_id, CAST(ship_date AS DATE) - CAST(order_date AS DATE) AS d
      FROM silver_orders WHERE order_date IS NOT NULL AND ship_date IS NOT NULL) o
LEFT JOIN (VALUES ('SM001', 5), ('SM002', 2), ('SM003', 0)) AS s(code, sla_max_days) ON s.code = o.shipping_method_id
GROUP BY o.source_system, o.shipping_method_id, s.sla_max_days
