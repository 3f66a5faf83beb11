-- The rows that each load inserts into or overwrites in the employee dimension.
-- uses: employee_writes
WITH named AS (SELECT *, concat(first_name, ' ', last_name) AS employee_name FROM employee_writes),
applied AS (
    SELECT e.*, m.employee_name AS manager_name
    FROM named e ASOF LEFT JOIN named m ON m.employee_id = e.manager_id AND e.now >= m.now
)
SELECT * EXCLUDE (first_name, last_name, record_no, content) FROM (
    SELECT *, [
        employee_name, coalesce(manager_name, ''), coalesce(email, ''), phone_number, coalesce(department, ''),
        coalesce(job_title, ''), coalesce(branch_id, ''), coalesce(manager_id, ''),
        coalesce(hire_date::VARCHAR, '1900-01-01'), coalesce(termination_date::VARCHAR, '1900-01-01'),
        coalesce(salary::VARCHAR, '0.00'), coalesce(is_active::VARCHAR, 'false')] AS content
    FROM applied
)
QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY employee_id ORDER BY now)
