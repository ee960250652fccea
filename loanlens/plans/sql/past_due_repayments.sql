-- Repayments with a positive number of days past due.
SELECT * FROM loan_repayments WHERE days_past_due > 0
