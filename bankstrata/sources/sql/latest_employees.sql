-- Each employee's newest row.
-- uses: employee_records
SELECT DISTINCT ON (employee_id) * FROM employee_records WHERE employee_id IS NOT NULL
ORDER BY extracted_at DESC, record_no DESC
