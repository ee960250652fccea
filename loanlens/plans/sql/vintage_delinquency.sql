-- Serious delinquency by disbursement month of approved loans.
WITH pairs AS (
    SELECT a.application_id, a.disbursement_date, r.days_past_due, r.amount_due
    FROM loan_repayments r
    JOIN loan_applications a ON a.application_id = r.loan_id AND a.application_status = 'Approved'
     AND a.disbursement_date IS NOT NULL
)
SELECT strftime(disbursement_date, '%Y-%m') AS vintage,
       COUNT(DISTINCT application_id) AS loans,
       COUNT(*) AS repayments,
       COUNT(*) FILTER (WHERE days_past_due >= 30) AS seriously_late,
       round((COUNT(*) FILTER (WHERE days_past_due >= 30))::DOUBLE / COUNT(*) * 100, 2) AS serious_rate,
       SUM(amount_due) AS amount_due
FROM pairs
GROUP BY 1
