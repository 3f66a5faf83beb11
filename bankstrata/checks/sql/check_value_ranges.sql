-- Scores, years, rates and terms out of range.
-- uses: all_latest
WITH judged AS (
    SELECT table_name, business_id, unnest(CASE table_name
        WHEN 'crm_customers' THEN [
            {rule_name: 'credit_score_range', value: credit_score, fails: credit_score < 300 OR credit_score > 850},
            {rule_name: 'customer_since_future', value: customer_since, fails: customer_since > 2025},
            {rule_name: 'customer_since_mismatch', value: customer_since, fails: customer_since <> year(onboard_date)}]
        WHEN 'cbs_accounts' THEN [
            {rule_name: 'interest_rate_range', value: interest_rate,
                fails: (interest_rate BETWEEN 0 AND 25) IS NOT TRUE},
            {rule_name: 'checking_interest', value: interest_rate,
                fails: interest_rate > 0 AND account_type IN ('Checking', 'Business Checking')}]
        WHEN 'los_loan_applications' THEN [
            {rule_name: 'interest_rate_range', value: interest_rate, fails: interest_rate < 0 OR interest_rate > 40},
            {rule_name: 'negative_term', value: term_months, fails: term_months < 0}] END, recursive := true)
    FROM all_latest
)
SELECT table_name, business_id, rule_name, value::DECIMAL(18, 4) AS bad_value FROM judged WHERE fails
