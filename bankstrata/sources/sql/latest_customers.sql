-- Each customer's newest row.
-- uses: customer_records
SELECT DISTINCT ON (customer_id) * FROM customer_records WHERE customer_id IS NOT NULL
ORDER BY updated_at DESC NULLS LAST, record_no DESC
