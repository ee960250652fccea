-- Repayment rows breaking each data-quality rule.
SELECT 'status_allowed' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(payment_status IN ('Paid', 'Late', 'Defaulted'), false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_repayments
UNION ALL
SELECT 'days_not_null' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(days_past_due IS NOT NULL, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_repayments
UNION ALL
SELECT 'days_non_negative' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(days_past_due >= 0, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_repayments
UNION ALL
SELECT 'paid_within_due' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce(amount_paid >= 0 AND amount_paid <= amount_due, false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_repayments
UNION ALL
SELECT 'status_matches_days' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce((payment_status = 'Paid' AND days_past_due = 0) OR (payment_status = 'Late' AND days_past_due BETWEEN 1 AND 29) OR (payment_status = 'Defaulted' AND days_past_due >= 30), false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_repayments
UNION ALL
SELECT 'paid_matches_status' AS rule_name, COUNT(*) FILTER (WHERE NOT coalesce((payment_status = 'Paid' AND amount_paid = amount_due) OR (payment_status = 'Defaulted' AND amount_paid = 0) OR (payment_status = 'Late' AND (amount_paid = amount_due OR amount_paid = floor(amount_due * 50) / 100 OR amount_paid = ceil(amount_due * 50) / 100)), false)) AS failed_rows, COUNT(*) AS total_rows FROM loan_repayments
