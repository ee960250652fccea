-- Row counts of the delinquency job's three inputs and of its joined facts.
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
)
SELECT 'customers' AS frame, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'loan_applications', COUNT(*) FROM loan_applications
UNION ALL SELECT 'loan_repayments', COUNT(*) FROM loan_repayments
UNION ALL SELECT 'joined', COUNT(*) FROM facts
