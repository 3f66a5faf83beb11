-- Each loan's newest row.
-- uses: loan_records
SELECT DISTINCT ON (loan_id) * FROM loan_records WHERE loan_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, record_no DESC
