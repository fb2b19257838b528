SELECT product_code, category_code_es, category_code_uk
FROM silver_products p
WHERE category_code_es <> 'not_defined' AND category_code_uk <> 'not_defined' AND category_code_es <> category_code_uk
  AND EXISTS (SELECT 1 FROM silver_categories c WHERE c.category_code = p.category_code_es)
  AND EXISTS (SELECT 1 FROM silver_categories c WHERE c.category_code = p.category_code_uk)
