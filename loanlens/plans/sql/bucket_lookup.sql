-- The delinquency rates cell for Home Loan, 60-89 Days.
WITH facts AS (
    SELECT r.*, a.product_type, a.application_channel, c.first_name, c.last_name, c.customer_id AS fact_customer_id,
           CASE WHEN r.days_past_due = 0 THEN 'Current'
                WHEN r.days_past_due BETWEEN 1 AND 29 THEN '1-29 Days'
                WHEN r.days_past_due BETWEEN 30 AND 59 THEN '30-59 Days'
                WHEN r.days_past_due BETWEEN 60 AND 89 THEN '60-89 Days'
                WHEN r.days_past_due >= 90 THEN '90+ Days'
                ELSE 'Current' END AS delinquency_bucket
    FROM loan_repayments r
    JOIN loan_applications a ON a.application_id = r.loan_id AND a.application_status = 'Approved'
    JOIN customers c ON c.customer_id = a.customer_id
),
counts AS (
    SELECT product_type, delinquency_bucket, COUNT(*) AS count FROM facts GROUP BY product_type, delinquency_bucket
),
rates AS (
    SELECT product_type, delinquency_bucket, count,
           SUM(count) OVER (PARTITION BY product_type) AS total_payments,
           round(count::DOUBLE / SUM(count) OVER (PARTITION BY product_type) * 100, 2) AS delinquency_rate
    FROM counts
)
SELECT product_type, delinquency_bucket, count, total_payments, delinquency_rate FROM rates
WHERE product_type = 'Home Loan' AND delinquency_bucket = '60-89 Days'
