-- The periods in which an account version and a version of its owner are both valid, without surrogate keys.
-- uses: account_versions
SELECT account_id, greatest(a._valid_from, c._valid_from) AS valid_from, least(a._valid_to, c._valid_to) AS valid_to,
    a._created_at AS account_version_at, account_status, overdraft_limit, interest_rate, customer_id,
    c._created_at AS customer_version_at, segment, risk_band
FROM account_versions a JOIN customer_versions c USING (customer_id)
WHERE valid_to IS NULL OR valid_from < valid_to
