-- The winning record of each account.
-- uses: account_records
SELECT DISTINCT ON (account_id) * EXCLUDE (extracted_at) FROM account_records
WHERE starts_with(account_id, 'ACC') AND updated_at <= extracted_at ORDER BY updated_at DESC, record_no DESC
