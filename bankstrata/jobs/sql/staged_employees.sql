-- The cleaned rows that each employee load scores.
-- uses: employee_records
SELECT DISTINCT ON (employee_id, extracted_at) * EXCLUDE (extracted_at) REPLACE (
    CASE WHEN length(rtrim(email, ' ')) < 6 THEN NULL
        WHEN NOT contains(email, '@') THEN replace(replace(email, ' ', '@'), 'example.com', '@example.com')
        ELSE email || if(contains(email, 'example.'), '', '.com') END AS email,
    if(upper(phone_number) <> 'UNKNOWN', upper(phone_number), 'N/A') AS phone_number,
    CASE WHEN is_active IS NULL OR termination_date = extracted_at THEN is_active
        ELSE termination_date IS NULL OR termination_date > extracted_at END AS is_active),
    extracted_at AS now
FROM employee_records ORDER BY record_no DESC
