-- Active flags that contradict the termination date, per staff list.
-- uses: employee_records
SELECT extracted_at, employee_id, is_active, termination_date,
    CASE is_active
        WHEN true THEN if(termination_date < extracted_at, 'active_after_end', NULL)
        WHEN false THEN CASE WHEN termination_date IS NULL THEN 'inactive_without_end'
            WHEN termination_date > extracted_at THEN 'inactive_before_end' END END AS problem
FROM (SELECT DISTINCT ON (extracted_at, employee_id) * FROM employee_records ORDER BY record_no DESC)
WHERE employee_id IS NOT NULL AND problem IS NOT NULL
