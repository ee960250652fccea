-- Repaid amounts less marketing costs per customer and acquisition channel.
WITH current_repayments AS (
    SELECT DISTINCT * FROM loan_repayments
    QUALIFY row_number() OVER (
        PARTITION BY repayment_id ORDER BY days_past_due DESC NULLS LAST, amount_paid, repayment_date DESC,
        amount_due DESC, loan_id DESC) = 1
),
applications AS (SELECT DISTINCT * FROM loan_applications),
costs AS (
    SELECT customer_id, application_channel, count(*) AS applications, sum(marketing_cost) AS marketing_cost
    FROM applications GROUP BY ALL
),
paid AS (
    SELECT a.customer_id, a.application_channel, sum(r.amount_paid) AS amount_paid
    FROM (SELECT DISTINCT customer_id, application_channel, application_id FROM applications) a
    JOIN current_repayments r ON r.loan_id = a.application_id GROUP BY ALL
)
SELECT c.customer_id, c.application_channel, c.applications, coalesce(p.amount_paid, 0) AS amount_paid, c.marketing_cost,
       coalesce(p.amount_paid, 0) - c.marketing_cost AS margin
FROM costs c LEFT JOIN paid p
  ON p.customer_id = c.customer_id AND p.application_channel IS NOT DISTINCT FROM c.application_channel
