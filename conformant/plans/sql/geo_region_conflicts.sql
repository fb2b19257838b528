SELECT country, city, list(DISTINCT region ORDER BY region) FILTER (WHERE region IS NOT NULL) AS regions,
       count(*)::BIGINT AS n_rows
FROM silver_customers
GROUP BY country, city
HAVING count(DISTINCT region) >= 2
