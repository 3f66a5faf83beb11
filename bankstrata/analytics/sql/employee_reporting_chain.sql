-- Management chains, from all pairs of an employee and someone above them.
-- uses: latest_employees
WITH RECURSIVE above(employee_id, superior) AS (
    SELECT employee_id, employee_id FROM latest_employees
    UNION
    SELECT a.employee_id, m.employee_id
    FROM above a JOIN latest_employees e ON e.employee_id = a.superior
    JOIN latest_employees m ON m.employee_id = e.manager_id
),
ends AS (
    SELECT e.employee_id AS superior, if(e.manager_id IS NULL, 'top', 'missing_manager') AS status
    FROM latest_employees e ANTI JOIN latest_employees m ON m.employee_id = e.manager_id
)
SELECT employee_id, coalesce(max(status), 'cycle') AS chain_status,
    max(superior) FILTER (status IS NOT NULL) AS top_employee_id,
    if(chain_status = 'cycle', NULL, count(*) - 1)::INT AS chain_depth,
    (SELECT count(*) FROM latest_employees r WHERE r.manager_id = a.employee_id AND r.employee_id <> r.manager_id)
        AS direct_reports,
    (SELECT count(*) - 1 FROM above r WHERE r.superior = a.employee_id) AS total_reports
FROM above a LEFT JOIN ends USING (superior) GROUP BY employee_id
