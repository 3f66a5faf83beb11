-- Every delivered customer row, with trimmed ids.
SELECT * REPLACE (
    nullif(trim(customer_id, ' '), '') AS customer_id,
    nullif(trim(national_id, ' '), '') AS national_id,
    nullif(trim(onboarding_branch_id, ' '), '') AS onboarding_branch_id)
FROM crm_customers
