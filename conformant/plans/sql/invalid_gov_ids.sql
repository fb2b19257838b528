SELECT source_system, customer_id, gov_id, count(*)::BIGINT AS n_rows
FROM (SELECT 'ES' AS source_system, id_cliente AS customer_id, id_oficial AS gov_id FROM customers_es
      UNION ALL SELECT 'UK', customer_id, gov_id FROM customers_uk)
WHERE gov_id IS NULL OR NOT regexp_full_match(gov_id, '[0-9]{8}[A-Z]|[A-Z]{2}[0-9]{6}[A-Z]')
GROUP BY 1, 2, 3
