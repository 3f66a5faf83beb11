-- Every delivered loan row, with trimmed ids.
SELECT * REPLACE (
    nullif(trim(loan_id, ' '), '') AS loan_id,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    nullif(trim(branch_id, ' '), '') AS branch_id,
    nullif(trim(loan_officer_employee_id, ' '), '') AS loan_officer_employee_id)
FROM los_loan_applications
