-- The values of the silver layer's code columns.
-- uses: silver_rows, profile_values
WITH profiled AS (
    SELECT table_name, column_name FROM profile_values
    UNION SELECT 'crm_customers', unnest(['customer_since', 'credit_score'])
)
SELECT table_name, column_name, cell[1] AS value_text, count(*) AS row_count
FROM (
    UNPIVOT (SELECT table_name, [COLUMNS(* EXCLUDE (table_name))::VARCHAR] FROM silver_rows)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE cell
)
JOIN profiled USING (table_name, column_name) GROUP BY ALL
