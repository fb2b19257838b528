SELECT source_system, rank, product_code, revenue_eur, n_lines
FROM (
    SELECT source_system, product_code, revenue_eur, n_lines,
           CAST(row_number() OVER (PARTITION BY source_system ORDER BY revenue_eur DESC NULLS LAST, product_code) AS INTEGER) AS rank
    FROM (
        SELECT f.source_system, f.product_code, CAST(sum(f.amount_eur) AS DOUBLE) AS revenue_eur, count(*)::BIGINT AS n_lines
        FROM fact_lines f
        WHERE f.product_code IN (SELECT product_code FROM silver_products WHERE product_code IS NOT NULL)
        GROUP BY 1, 2
    )
)
WHERE rank <= 10
