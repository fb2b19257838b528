SELECT source_system, entity, raw_code, count(*)::BIGINT AS n_rows
FROM (
    SELECT 'ES' AS source_system, 'category' AS entity, codigo AS raw_code, 'C[0-9]{3}' AS p FROM categories_es
    UNION ALL SELECT 'UK', 'category', code, 'C[0-9]{3}' FROM categories_uk
    UNION ALL SELECT 'ES', 'product', codigo, 'P[0-9]{5}' FROM products_es
    UNION ALL SELECT 'UK', 'product', code, 'P[0-9]{5}' FROM products_uk
)
WHERE raw_code IS NULL OR NOT regexp_full_match(raw_code, p)
GROUP BY 1, 2, 3
