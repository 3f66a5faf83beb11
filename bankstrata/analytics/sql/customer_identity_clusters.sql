-- Customers connected through shared national ids and email addresses, by transitive closure.
-- uses: latest_customers
WITH RECURSIVE tokens AS (
    SELECT customer_id, 'id' AS kind, national_id AS token FROM latest_customers
    UNION ALL
    SELECT customer_id, 'email', lower(trim(email, ' ')) AS address FROM latest_customers
    WHERE length(address) >= 6 AND regexp_matches(address, '@.*\.', 's')
),
connected(customer_id, other) AS (
    SELECT customer_id, customer_id FROM latest_customers
    UNION
    SELECT c.customer_id, theirs.customer_id
    FROM connected c JOIN tokens own ON own.customer_id = c.other JOIN tokens theirs USING (kind, token)
)
SELECT customer_id, min(other) AS master_customer_id, count(*) AS cluster_size FROM connected GROUP BY customer_id
