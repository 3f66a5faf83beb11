-- Every delivered account row, with trimmed ids.
SELECT * REPLACE (
    nullif(trim(account_id, ' '), '') AS account_id,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    nullif(trim(branch_id, ' '), '') AS branch_id,
    nullif(trim(assigned_employee_id, ' '), '') AS assigned_employee_id)
FROM cbs_accounts
