-- Each branch's newest row.
-- uses: branch_records
SELECT DISTINCT ON (branch_id) * FROM branch_records WHERE branch_id IS NOT NULL
ORDER BY extracted_at DESC, record_no DESC
