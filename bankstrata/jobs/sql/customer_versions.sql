-- The customer dimension without its surrogate keys.
-- uses: customer_dimension_changes
WITH versions AS (
    SELECT *, lead(now) OVER (PARTITION BY customer_id ORDER BY now) AS expired_at
    FROM customer_dimension_changes WHERE starts_version
)
SELECT DISTINCT ON (v.customer_id, v.now)
    v.* EXCLUDE (now, overwrites, starts_version, expired_at) REPLACE (
        c.customer_name AS customer_name, c.email AS email, c.phone_number AS phone_number,
        c.preferred_language AS preferred_language, c.updated_at AS updated_at),
    v.now AS _created_at, v.now::DATE AS _valid_from, expired_at::DATE AS _valid_to, expired_at IS NULL AS _is_active
FROM versions v JOIN customer_dimension_changes c ON c.customer_id = v.customer_id
WHERE c.now = v.now OR (c.overwrites AND c.now > v.now AND c.now <= coalesce(expired_at, c.now))
ORDER BY c.now DESC
