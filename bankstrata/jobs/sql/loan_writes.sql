-- The rows that each load inserts into or replaces in the silver loans.
-- uses: staged_loans
SELECT * EXCLUDE (factor) FROM staged_loans WHERE starts_with(loan_id, 'LN')
WINDOW earlier AS (PARTITION BY loan_id ORDER BY now ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY coalesce(coalesce(updated_at, '1900-01-01') > max(coalesce(updated_at, '1900-01-01')) OVER earlier, true)
