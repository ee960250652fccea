-- Twelve 30-day installments per approved, disbursed loan; each a twelfth of the amount, half up to cents.
SELECT a.application_id AS loan_id, CAST(i AS INTEGER) AS installment,
       a.disbursement_date + CAST(30 * i AS INTEGER) AS repayment_date,
       CAST(((2 * CAST(a.loan_amount * 100 AS HUGEINT) + 12) // 24) / 100.0 AS DECIMAL(10,2)) AS amount_due
FROM loan_applications a, range(1, 13) AS r(i)
WHERE a.application_status = 'Approved' AND a.disbursement_date IS NOT NULL
