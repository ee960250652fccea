-- Loan application rows breaking each data-quality rule.
SELECT 'application_id_not_null' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(application_id IS NOT NULL, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'customer_id_not_null' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(customer_id IS NOT NULL, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'status_allowed' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(application_status IN ('Approved', 'Rejected', 'Pending'), false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'product_allowed' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(product_type IN (SELECT product_type FROM marketing_costs WHERE product_type IS NOT NULL), false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'channel_allowed' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(application_channel IN (SELECT channel FROM marketing_costs WHERE channel IS NOT NULL), false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'amount_range' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(loan_amount BETWEEN 1000.00 AND 100000.00, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'cost_range' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(marketing_cost BETWEEN 50.00 AND 500.00, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'approval_dates' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(CASE WHEN application_status = 'Approved' THEN approval_date IS NOT NULL AND disbursement_date IS NOT NULL ELSE approval_date IS NULL AND disbursement_date IS NULL END, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
UNION ALL
SELECT 'date_order' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(approval_date IS NULL OR approval_date >= application_date, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_applications
