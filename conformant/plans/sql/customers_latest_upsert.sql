SELECT * EXCLUDE (rn)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY global_customer_id
        ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, gov_id DESC NULLS LAST, customer_name DESC NULLS LAST,
                 email DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST,
                 postal_code DESC NULLS LAST, address DESC NULLS LAST, registration_date DESC NULLS LAST,
                 deactivation_date DESC NULLS LAST, activation_date DESC NULLS LAST) AS rn
    FROM silver_customers
    WHERE global_customer_id IS NOT NULL
)
WHERE rn = 1
