-- The rows that each load inserts into or replaces in the silver employees.
-- uses: staged_employees
SELECT * EXCLUDE (content) FROM (
    SELECT *, [
        coalesce(first_name, ''), coalesce(last_name, ''), coalesce(email, ''), phone_number,
        coalesce(department, ''), coalesce(job_title, ''), coalesce(branch_id, ''), coalesce(manager_id, ''),
        coalesce(hire_date::VARCHAR, '1900-01-01'), coalesce(termination_date::VARCHAR, '1900-01-01'),
        coalesce(salary::VARCHAR, '1.00'), coalesce(is_active::VARCHAR, 'false')] AS content
    FROM staged_employees WHERE starts_with(employee_id, 'EMP')
)
QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY employee_id ORDER BY now)
