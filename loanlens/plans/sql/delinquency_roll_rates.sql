-- Month-to-month movement between lateness buckets of approved loans (worst repayment per loan-month), per product.
WITH states AS (
    SELECT r.loan_id, date_diff('month', DATE '2000-01-01', date_trunc('month', r.repayment_date)) AS m,
           max(coalesce(r.days_past_due, 0)) AS days
    FROM loan_repayments r
    WHERE r.repayment_date IS NOT NULL
    GROUP BY 1, 2
),
labelled AS (
    SELECT s.loan_id, p.product_type, s.m,
           CASE WHEN s.days = 0 THEN 'Current' WHEN s.days BETWEEN 1 AND 29 THEN '1-29 Days'
                WHEN s.days BETWEEN 30 AND 59 THEN '30-59 Days' WHEN s.days BETWEEN 60 AND 89 THEN '60-89 Days'
                WHEN s.days >= 90 THEN '90+ Days' ELSE 'Current' END AS bucket
    FROM states s
    JOIN (SELECT DISTINCT application_id, product_type FROM loan_applications WHERE application_status = 'Approved') p
      ON p.application_id = s.loan_id
),
counts AS (
    SELECT a.product_type, a.bucket AS from_bucket, b.bucket AS to_bucket, COUNT(*) AS transitions
    FROM labelled a
    JOIN labelled b ON b.loan_id = a.loan_id AND b.product_type IS NOT DISTINCT FROM a.product_type AND b.m = a.m + 1
    GROUP BY 1, 2, 3
)
SELECT product_type, from_bucket, to_bucket, transitions,
       round(transitions::DOUBLE / SUM(transitions) OVER (PARTITION BY product_type, from_bucket) * 100, 2) AS roll_rate
FROM counts
