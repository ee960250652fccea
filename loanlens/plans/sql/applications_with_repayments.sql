-- Each application paired with each of its repayments, any status.
SELECT a.customer_id, a.application_id, a.application_status,
       r.repayment_id, r.amount_paid, r.payment_status, r.days_past_due
FROM loan_applications a JOIN loan_repayments r ON a.application_id = r.loan_id
