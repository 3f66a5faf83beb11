-- The rows that each load inserts into or replaces in the silver customers.
-- uses: staged_customers
SELECT * FROM staged_customers WHERE starts_with(customer_id, 'CUST')
WINDOW earlier AS (PARTITION BY customer_id ORDER BY now ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY coalesce(coalesce(updated_at, '1900-01-01') > max(coalesce(updated_at, '1900-01-01')) OVER earlier, true)
