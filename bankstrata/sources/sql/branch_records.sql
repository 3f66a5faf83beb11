-- Every delivered branch row, with trimmed ids.
SELECT * REPLACE (
    nullif(trim(branch_id, ' '), '') AS branch_id,
    nullif(trim(manager_employee_id, ' '), '') AS manager_employee_id)
FROM cbs_branches
