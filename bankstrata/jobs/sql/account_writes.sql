-- The rows that each load inserts into or replaces in the silver accounts.
-- uses: staged_accounts
SELECT * EXCLUDE (has_parent) FROM staged_accounts WHERE has_parent AND starts_with(account_id, 'ACC')
WINDOW earlier AS (PARTITION BY account_id ORDER BY now ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY coalesce(coalesce(updated_at, '1900-01-01') > max(coalesce(updated_at, '1900-01-01')) OVER earlier, true)
