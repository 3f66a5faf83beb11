-- The employee dimension without its surrogate keys.
-- uses: employee_dimension_writes
SELECT DISTINCT ON (employee_id) * EXCLUDE (now),
    arg_min(manager_id, now) FILTER (manager_name IS NOT NULL) OVER (PARTITION BY employee_id) AS keyed_manager_id
FROM employee_dimension_writes ORDER BY now DESC
