-- Every delivered employee row, with trimmed ids.
SELECT * REPLACE (
    nullif(trim(employee_id, ' '), '') AS employee_id,
    nullif(trim(branch_id, ' '), '') AS branch_id,
    nullif(trim(manager_id, ' '), '') AS manager_id)
FROM hrms_employees
