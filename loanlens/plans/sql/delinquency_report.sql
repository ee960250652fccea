-- Delinquency rates widened with the three most overdue repayments of each cell.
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
),
ranked AS (
    SELECT product_type, delinquency_bucket, days_past_due, first_name, last_name, fact_customer_id AS customer_id,
           row_number() OVER (PARTITION BY product_type, delinquency_bucket
                              ORDER BY days_past_due DESC, fact_customer_id ASC NULLS FIRST, repayment_id ASC NULLS FIRST,
                                       first_name ASC NULLS FIRST, last_name ASC NULLS FIRST) AS rank,
           first_name || ' ' || last_name AS customer_name
    FROM facts
    WHERE days_past_due > 0
    QUALIFY rank <= 3
)
SELECT r.product_type, r.delinquency_bucket, r.delinquency_rate,
       max(t.customer_name) FILTER (WHERE t.rank = 1) AS customer_1_name,
       max(t.customer_id) FILTER (WHERE t.rank = 1) AS customer_1_id,
       max(t.days_past_due) FILTER (WHERE t.rank = 1) AS customer_1_days_past_due,
       max(t.customer_name) FILTER (WHERE t.rank = 2) AS customer_2_name,
       max(t.customer_id) FILTER (WHERE t.rank = 2) AS customer_2_id,
       max(t.days_past_due) FILTER (WHERE t.rank = 2) AS customer_2_days_past_due,
       max(t.customer_name) FILTER (WHERE t.rank = 3) AS customer_3_name,
       max(t.customer_id) FILTER (WHERE t.rank = 3) AS customer_3_id,
       max(t.days_past_due) FILTER (WHERE t.rank = 3) AS customer_3_days_past_due
FROM rates r
LEFT JOIN ranked t ON t.product_type IS NOT DISTINCT FROM r.product_type
                  AND t.delinquency_bucket = r.delinquency_bucket AND r.delinquency_bucket <> 'Current'
GROUP BY r.product_type, r.delinquency_bucket, r.delinquency_rate
