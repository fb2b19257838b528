SELECT source_system, kind, label, count(*)::BIGINT AS n_orders
FROM (
    SELECT source_system, 'payment' AS kind, lower(trim(payment_type, ws.c)) AS label,
           lower(trim(payment_type, ws.c)) IN ('tarjeta', 'card', 'credit card', 'tarjeta de credito', 'transferencia',
                                               'bank transfer', 'contra reembolso', 'cash on delivery') AS mapped
    FROM silver_orders CROSS JOIN ws
    UNION ALL
    SELECT source_system, 'status', lower(trim(status, ws.c)),
           lower(trim(status, ws.c)) IN ('delivered', 'entregado', 'shipped', 'enviado', 'pending', 'pendiente')
    FROM silver_orders CROSS JOIN ws
    UNION ALL
    SELECT source_system, 'delivery', delivery_method, shipping_method_id <> 'not_defined'
    FROM silver_orders
)
WHERE mapped IS NOT TRUE
GROUP BY 1, 2, 3
