SELECT global_customer_id, customer_id, gov_id, customer_name, email, country, region, city, postal_code, address,
       registration_date, deactivation_date, activation_date,
       loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to,
       lead(loaded_at) OVER w IS NULL AS is_current
FROM (
    SELECT *, lag(state) OVER w AS prev
    FROM (
        SELECT *, row(customer_id, gov_id, customer_name, email, country, region, city, postal_code, address,
                      registration_date, deactivation_date, activation_date) AS state,
               row_number() OVER (
                   PARTITION BY global_customer_id, loaded_at
                   ORDER BY customer_id DESC NULLS LAST, gov_id DESC NULLS LAST, customer_name DESC NULLS LAST,
                            email DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST,
                            city DESC NULLS LAST, postal_code DESC NULLS LAST, address DESC NULLS LAST,
                            registration_date DESC NULLS LAST, deactivation_date DESC NULLS LAST,
                            activation_date DESC NULLS LAST) AS pick
        FROM silver_customers
        WHERE global_customer_id IS NOT NULL
    )
    WHERE pick = 1
    WINDOW w AS (PARTITION BY global_customer_id ORDER BY loaded_at)
)
WHERE prev IS NULL OR prev IS DISTINCT FROM state
WINDOW w AS (PARTITION BY global_customer_id ORDER BY loaded_at)
