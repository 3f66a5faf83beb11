-- The silver rows that reach the customer dimension, and whether each overwrites the active version or starts one.
-- uses: customer_writes
WITH shaped AS (
    SELECT *, concat(first_name, ' ', last_name) AS customer_name, onboarding_branch_id AS branch_id,
        [customer_name, coalesce(email, ''), phone_number, preferred_language] AS contact,
        [company_name, coalesce(segment, ''), coalesce(risk_band, ''), coalesce(date_of_birth::VARCHAR, '1900-01-01'),
            gender, address_line_1, coalesce(city, ''), coalesce(state, ''), coalesce(zip_code, ''),
            coalesce(country, ''), coalesce(is_active::VARCHAR, 'false'), coalesce(marketing_opt_in::VARCHAR, 'false'),
            coalesce(annual_income::VARCHAR, '0.00'), coalesce(credit_score::VARCHAR, '0')] AS tracked
    FROM customer_writes
)
SELECT * EXCLUDE (first_name, last_name, onboarding_branch_id, record_no, contact, tracked),
    coalesce(contact <> lag(contact) OVER history, false) AS overwrites,
    tracked IS DISTINCT FROM lag(tracked) OVER history AS starts_version
FROM shaped WINDOW history AS (PARTITION BY customer_id ORDER BY now)
