, due AS (
    SELECT global_customer_id
    FROM silver_customers
    WHERE global_customer_id IS NOT NULL
    GROUP BY global_customer_id
    HAVING max(deactivation_date) FILTER (deactivation_date <> TIMESTAMP '1700-01-01') < TIMESTAMP '2023-01-01'
       AND max(activation_date) <= max(deactivation_date)
)
SELECT c.* REPLACE (
           CASE WHEN d.global_customer_id IS NULL THEN c.gov_id END AS gov_id,
           CASE WHEN d.global_customer_id IS NULL THEN c.customer_name END AS customer_name,
           CASE WHEN d.global_customer_id IS NULL THEN c.email END AS email,
           CASE WHEN d.global_customer_id IS NULL THEN c.postal_code END AS postal_code,
           CASE WHEN d.global_customer_id IS NULL THEN c.address END AS address),
       d.global_customer_id IS NOT NULL AS erased
FROM silver_customers c LEFT JOIN due d USING (global_customer_id)
