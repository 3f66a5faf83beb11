-- Each account's newest row.
-- uses: account_records
SELECT DISTINCT ON (account_id) * FROM account_records WHERE account_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, record_no DESC
