-- Current email addresses that are missing or malformed.
-- uses: all_latest
SELECT table_name, business_id, email,
    CASE WHEN coalesce(trim(email, ' '), '') = '' THEN 'missing'
        WHEN length(rtrim(email, ' ')) < 6 THEN 'too_short'
        WHEN NOT regexp_matches(email, '@.*\.', 's') THEN 'bad_shape' END AS problem
FROM all_latest WHERE table_name IN ('crm_customers', 'hrms_employees', 'cbs_branches') AND problem IS NOT NULL
