-- The spells during which a customer version or an employee names one branch.
-- uses: customer_versions, employee_dimension_writes
SELECT 'dim_customers' AS dimension, customer_id AS entity_id, _created_at, branch_id, _created_at AS since,
    lead(_created_at) OVER (PARTITION BY customer_id ORDER BY _created_at) AS until
FROM customer_versions
UNION ALL
SELECT 'dim_employees', employee_id, min(now) OVER history, branch_id, now, lead(now) OVER history
FROM employee_dimension_writes WINDOW history AS (PARTITION BY employee_id ORDER BY now)
