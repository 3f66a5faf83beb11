-- Every rule's result for every load of every source, before anything is quarantined.
-- uses: staged_customers, staged_employees, staged_accounts, branch_records, staged_transactions, staged_loans
WITH loads AS (SELECT table_name, extracted_at AS now FROM deliveries),
failures AS (
    SELECT table_name, now, count(record_no) AS checked, MAP {
        'PK Null': count(record_no) - count(customer_id),
        'Invalid PK': count_if(NOT starts_with(customer_id, 'CUST')),
        'Invalid DOB': count_if(date_of_birth > now),
        'New Country': count_if(country <> 'USA'),
        'Invalid Credit Score': count_if(credit_score < 300 OR credit_score > 850),
        'Invalid Log Date': count_if(year(onboard_date) <> customer_since),
        'Invalid Year': count_if(customer_since > year(now)),
        'Invalid Creation Date': count_if(created_at > now)} AS failed
    FROM loads LEFT JOIN staged_customers USING (now) WHERE table_name = 'crm_customers' GROUP BY table_name, now
    UNION ALL
    SELECT table_name, now, count(record_no), MAP {
        'PK Null': count(record_no) - count(employee_id),
        'Invalid PK': count_if(NOT starts_with(employee_id, 'EMP')),
        'FK Null': count(record_no) - count(branch_id),
        'Invalid Hire Date': count_if(hire_date > least(termination_date, now))}
    FROM loads JOIN staged_employees USING (now) WHERE table_name = 'hrms_employees' GROUP BY table_name, now
    UNION ALL
    SELECT table_name, now, count(record_no), MAP {
        'PK Null': count(record_no) - count(account_id),
        'Invalid PK': count_if(NOT starts_with(account_id, 'ACC')),
        'Invalid Open Date': count_if(open_date > least(close_date, now)),
        'Invalid Creation Date': count_if(created_at > least(updated_at, now)),
        'Invalid Currency Code': count(record_no) - count(nullif(trim(currency_code, ' '), '')),
        'New Currency Code': count_if(currency_code NOT IN ('CAD', 'USD', 'GBP', 'EUR')),
        'Invalid Available Balance': count(record_no) FILTER ((available_balance >= 0) IS NOT TRUE),
        'Invalid Current Balance': count(record_no) FILTER (current_balance IS NULL OR unbalanced),
        'Invalid Overdraft Limit': count(record_no) FILTER ((overdraft_limit >= 0) IS NOT TRUE OR unbalanced),
        'Invalid Interest Rate': count(record_no) FILTER (
            (interest_rate BETWEEN 0 AND if(account_type IN ('Checking', 'Business Checking'), 0, 25)) IS NOT TRUE)}
    FROM loads LEFT JOIN (
        SELECT *, available_balance <> current_balance::DECIMAL(28, 2) + overdraft_limit AS unbalanced
        FROM staged_accounts WHERE has_parent
    ) USING (now) WHERE table_name = 'cbs_accounts' GROUP BY table_name, now
    UNION ALL
    SELECT 'cbs_branches', extracted_at, count(*), MAP {
        'PK Duplicate': count(*) - count(DISTINCT branch_id),
        'PK Null': count(*) - count(branch_id),
        'Invalid PK': count_if(NOT starts_with(branch_id, 'BRN')),
        'FK Null': count(*) - count(manager_employee_id),
        'Invalid Opened Date': count_if(opened_date > extracted_at),
        'Invalid Country': count(*) - count(nullif(trim(country, ' '), '')),
        'New Country': count_if(country <> 'USA')}
    FROM branch_records GROUP BY extracted_at
    UNION ALL
    SELECT table_name, now, count(record_no), MAP {
        'PK Null': count(record_no) - count(transaction_id),
        'Invalid PK': count_if(NOT starts_with(transaction_id, 'TXN')),
        'Unexpected Counterpart Account ID':
            count(counterpart_account_id) FILTER (transaction_type NOT IN ('Transfer', 'Wire Transfer')),
        'Invalid Currency': count(record_no) - count(nullif(trim(currency, ' '), '')),
        'New Currency': count_if(currency NOT IN ('CAD', 'USD', 'GBP', 'EUR')),
        'Invalid Transaction Date': count_if(transaction_date > now),
        'Invalid Transaction DateTime':
            count_if(transaction_date || ' ' || transaction_time
                <> strftime(transaction_date_time, '%Y-%m-%d %H:%M:%S')),
        'Invalid Creation Date': count_if(created_at > now)}
    FROM loads LEFT JOIN (SELECT * FROM staged_transactions WHERE has_parent) USING (now)
    WHERE table_name = 'cbs_transactions' GROUP BY table_name, now
    UNION ALL
    SELECT table_name, now, count(record_no), MAP {
        'PK Null': count(record_no) - count(loan_id),
        'Invalid PK': count_if(NOT starts_with(loan_id, 'LN')),
        'Approved Amount Null': count_if(is_granted AND approved_amount IS NULL),
        'Monthly Payment Null': count_if(is_granted AND monthly_payment IS NULL),
        'Invalid Monthly Payment': count_if(monthly_payment - approved_amount / factor > 1),
        'Invalid Application Date': count_if(application_date > least(decision_date, disbursement_date, now)),
        'Invalid Decision Date': count_if(decision_date > least(disbursement_date, now)),
        'Invalid Disbursement Date': count_if(disbursement_date > now),
        'Invalid Creation Date': count_if(created_at > least(updated_at, now))}
    FROM loads LEFT JOIN (
        SELECT *, loan_status IN ('Approved', 'Disbursed', 'In Arrears', 'Defaulted', 'Closed') AS is_granted
        FROM staged_loans
    ) USING (now) WHERE table_name = 'los_loan_applications' GROUP BY table_name, now
),
levelled AS (
    SELECT table_name, now, checked, rule.key AS check_name, coalesce(rule.value, 0)::BIGINT AS records_failed,
        CASE WHEN contains(check_name, 'PK') THEN 'Critical' WHEN starts_with(check_name, 'New') THEN 'Info'
            ELSE 'Warning' END AS level
    FROM (SELECT table_name, now, checked, unnest(map_entries(failed)) AS rule FROM failures)
)
SELECT table_name, now AS checked_at, check_name, if(records_failed > 0, level, NULL) AS severity,
    checked AS records_checked, records_failed,
    CASE WHEN records_failed = 0 THEN 'Passed' WHEN level = 'Info' THEN 'Warning' ELSE 'Failed' END AS dq_status
FROM levelled
