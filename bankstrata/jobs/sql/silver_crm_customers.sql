-- The silver customers after the last load.
-- uses: customer_writes
SELECT DISTINCT ON (customer_id) * EXCLUDE (record_no, now),
    min(now) OVER (PARTITION BY customer_id) AS _created_at, nullif(now, _created_at) AS _updated_at
FROM customer_writes ORDER BY now DESC
