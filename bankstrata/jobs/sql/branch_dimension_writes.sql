-- The rows that each load inserts into or overwrites in the branch dimension.
-- uses: branch_writes, silver_hrms_employees
WITH applied AS (
    SELECT b.* EXCLUDE (record_no, manager_employee_id) REPLACE (zip_code::VARCHAR AS zip_code),
        manager_employee_id AS manager_id, e.employee_id AS keyed_manager_id
    FROM branch_writes b
    LEFT JOIN silver_hrms_employees e ON e.employee_id = manager_employee_id AND e._created_at <= now
)
SELECT * EXCLUDE (content) REPLACE (first_value(opened_date) OVER history AS opened_date) FROM (
    SELECT *, [
        coalesce(branch_name, ''), coalesce(branch_type, ''), coalesce(address_line_1, ''), coalesce(city, ''),
        coalesce(state, ''), coalesce(zip_code, ''), coalesce(country, ''), coalesce(phone_number, ''),
        coalesce(email, ''), coalesce(is_active::VARCHAR, 'false'), coalesce(region, ''), coalesce(manager_id, ''),
        coalesce(keyed_manager_id, '')] AS content
    FROM applied
)
WINDOW history AS (PARTITION BY branch_id ORDER BY now)
QUALIFY content IS DISTINCT FROM lag(content) OVER history
