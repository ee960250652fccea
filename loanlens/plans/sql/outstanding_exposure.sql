-- Per customer: due, paid and outstanding amounts on approved loans and the share outstanding 30+ days late.
WITH current_repayments AS (
    SELECT DISTINCT * FROM loan_repayments
    QUALIFY repayment_id IS NULL OR row_number() OVER (
        PARTITION BY repayment_id ORDER BY days_past_due DESC NULLS LAST, amount_paid,
        repayment_date DESC NULLS LAST, amount_due DESC NULLS LAST, loan_id DESC NULLS LAST,
        payment_status DESC NULLS LAST) = 1
),
pairs AS (
    SELECT a.customer_id, a.application_id, r.amount_due, r.amount_paid, r.days_past_due
    FROM current_repayments r
    JOIN (SELECT DISTINCT application_id, customer_id FROM loan_applications WHERE application_status = 'Approved') a
      ON a.application_id = r.loan_id
),
per_customer AS (
    SELECT customer_id, COUNT(DISTINCT application_id) AS loans, SUM(amount_due) AS amount_due,
           SUM(amount_paid) AS amount_paid,
           COALESCE(SUM(amount_due - amount_paid) FILTER (WHERE days_past_due >= 30), 0) AS late_outstanding
    FROM pairs GROUP BY customer_id
)
SELECT customer_id, loans, amount_due, amount_paid, amount_due - amount_paid AS outstanding, late_outstanding,
       CASE WHEN amount_due - amount_paid = 0 THEN NULL
            ELSE round(CAST(late_outstanding AS DECIMAL(38,10)) / (amount_due - amount_paid) * 100, 2) END AS late_share
FROM per_customer
