-- Key values that are blank, wrongly prefixed or padded.
-- uses: all_cells
WITH keyed AS (
    SELECT *, CASE
        WHEN column_name = 'customer_id' THEN 'CUST'
        WHEN column_name = 'account_id' THEN 'ACC'
        WHEN column_name = 'transaction_id' THEN 'TXN'
        WHEN column_name = 'loan_id' THEN 'LN'
        WHEN ends_with(column_name, 'branch_id') THEN 'BRN'
        WHEN ends_with(column_name, 'employee_id') OR column_name = 'manager_id' THEN 'EMP' END AS prefix
    FROM all_cells
)
SELECT table_name, column_name, value_text AS raw_value,
    CASE WHEN trim(value_text, ' ') = '' THEN 'blank'
        WHEN NOT starts_with(trim(value_text, ' '), prefix) THEN 'prefix'
        WHEN value_text LIKE ' %' OR value_text LIKE '% ' THEN 'untrimmed' END AS problem,
    count(*) AS row_count
FROM keyed WHERE prefix IS NOT NULL AND problem IS NOT NULL GROUP BY ALL
