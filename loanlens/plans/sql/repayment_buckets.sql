-- Every repayment labelled with its lateness bucket.
SELECT r.repayment_id, r.loan_id, r.days_past_due, CASE WHEN r.days_past_due = 0 THEN 'Current'
                WHEN r.days_past_due BETWEEN 1 AND 29 THEN '1-29 Days'
                WHEN r.days_past_due BETWEEN 30 AND 59 THEN '30-59 Days'
                WHEN r.days_past_due BETWEEN 60 AND 89 THEN '60-89 Days'
                WHEN r.days_past_due >= 90 THEN '90+ Days'
                ELSE 'Current' END AS delinquency_bucket
FROM loan_repayments r
