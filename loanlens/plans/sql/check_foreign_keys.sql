-- Child rows whose non-null reference matches no parent key.
SELECT 'applications_customers' AS relation, a.application_id AS child_id, a.customer_id AS missing_value
FROM loan_applications a
WHERE a.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
UNION ALL
SELECT 'repayments_applications', r.repayment_id, r.loan_id
FROM loan_repayments r
WHERE r.loan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loan_applications a WHERE a.application_id = r.loan_id)
