-- The repayments with money widened to decimal(38,9), every row kept.
SELECT repayment_id, loan_id, repayment_date, CAST(amount_due AS DECIMAL(38,9)) AS amount_due,
       CAST(amount_paid AS DECIMAL(38,9)) AS amount_paid, payment_status, CAST(days_past_due AS BIGINT) AS days_past_due
FROM loan_repayments
