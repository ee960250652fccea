-- Cumulative due and paid by months since disbursement, per vintage of approved loans.
WITH current_repayments AS (
    SELECT DISTINCT * FROM loan_repayments
    QUALIFY repayment_id IS NULL OR row_number() OVER (
        PARTITION BY repayment_id ORDER BY days_past_due DESC NULLS LAST, amount_paid,
        repayment_date DESC NULLS LAST, amount_due DESC NULLS LAST, loan_id DESC NULLS LAST,
        payment_status DESC NULLS LAST) = 1
),
pairs AS (
    SELECT strftime(a.disbursement_date, '%Y-%m') AS vintage,
           date_diff('month', date_trunc('month', a.disbursement_date), date_trunc('month', r.repayment_date)) AS m,
           r.amount_due, r.amount_paid
    FROM current_repayments r
    JOIN (SELECT DISTINCT application_id, disbursement_date FROM loan_applications
          WHERE application_status = 'Approved' AND disbursement_date IS NOT NULL) a ON a.application_id = r.loan_id
    WHERE r.repayment_date IS NOT NULL
),
per_month AS (
    SELECT vintage, m, SUM(amount_due) AS due, SUM(amount_paid) AS paid FROM pairs GROUP BY 1, 2
),
cum AS (
    SELECT vintage, m AS months_since_disbursement,
           SUM(due) OVER (PARTITION BY vintage ORDER BY m) AS cumulative_due,
           SUM(paid) OVER (PARTITION BY vintage ORDER BY m) AS cumulative_paid
    FROM per_month
)
SELECT vintage, months_since_disbursement, cumulative_due, cumulative_paid,
       CASE WHEN cumulative_due = 0 THEN NULL
            ELSE (CASE WHEN cumulative_paid >= 0
                       THEN (2 * CAST(cumulative_paid * 100 AS HUGEINT) * 10000 + CAST(cumulative_due * 100 AS HUGEINT)) // (2 * CAST(cumulative_due * 100 AS HUGEINT))
                       ELSE -((2 * CAST(-cumulative_paid * 100 AS HUGEINT) * 10000 + CAST(cumulative_due * 100 AS HUGEINT)) // (2 * CAST(cumulative_due * 100 AS HUGEINT))) END) / 100.0
       END AS collected_share
FROM cum
