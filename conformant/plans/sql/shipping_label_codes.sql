SELECT l.src AS source_system, l.raw AS raw_label, lower(trim(l.raw, ws.c)) AS label,
       coalesce(v.code, 'not_defined') AS shipping_method_id
FROM (SELECT DISTINCT 'ES' AS src, metodo_envio AS raw FROM orders_es
      UNION SELECT DISTINCT 'UK', delivery_method FROM orders_uk) l
CROSS JOIN ws
LEFT JOIN ship_vocab v ON v.src = l.src AND v.label = lower(trim(l.raw, ws.c))
