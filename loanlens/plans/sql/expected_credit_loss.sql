-- Expected loss per product and lateness bucket at the end of 2025: exposure times the chance of default within 12 months.
WITH RECURSIVE repayments AS (
    SELECT * FROM loan_repayments
    QUALIFY row_number() OVER (PARTITION BY repayment_id ORDER BY days_past_due DESC NULLS LAST, amount_paid,
                               repayment_date DESC, amount_due DESC, loan_id DESC) = 1
),
owned AS (
    SELECT p.product_type, r.loan_id, date_trunc('month', r.repayment_date) AS m, r.amount_due,
           CASE WHEN r.repayment_date <= DATE '2025-12-31' THEN r.amount_paid ELSE 0 END AS paid,
           CASE WHEN r.repayment_date <= DATE '2025-12-31' THEN coalesce(r.days_past_due, 0) END AS days
    FROM repayments r
    JOIN (SELECT DISTINCT application_id, product_type FROM loan_applications WHERE application_status = 'Approved') p
      ON p.application_id = r.loan_id
),
states AS (
    SELECT product_type, loan_id, m,
           CASE WHEN max(days) >= 90 THEN '90+ Days' WHEN max(days) >= 60 THEN '60-89 Days'
                WHEN max(days) >= 30 THEN '30-59 Days' WHEN max(days) >= 1 THEN '1-29 Days' ELSE 'Current' END AS bucket
    FROM owned WHERE days IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT a.product_type, a.bucket AS origin, b.bucket AS target,
           count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY a.product_type, a.bucket) AS share
    FROM states a
    JOIN states b ON b.loan_id = a.loan_id AND b.product_type IS NOT DISTINCT FROM a.product_type AND b.m = a.m + INTERVAL 1 MONTH
    GROUP BY a.product_type, a.bucket, b.bucket
),
buckets AS (
    SELECT DISTINCT o.product_type, b.bucket
    FROM owned o, (VALUES ('Current'), ('1-29 Days'), ('30-59 Days'), ('60-89 Days'), ('90+ Days')) b(bucket)
),
chances AS (
    SELECT 0 AS step, product_type, bucket, CASE WHEN bucket = '90+ Days' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS chance
    FROM buckets
    UNION ALL
    SELECT c.step + 1, c.product_type, b.bucket,
           CASE WHEN b.bucket = '90+ Days' THEN 1.0::DOUBLE ELSE coalesce(sum(m.share * c.chance), 0)::DOUBLE END
    FROM chances c
    JOIN buckets b ON b.product_type IS NOT DISTINCT FROM c.product_type
    LEFT JOIN moves m ON m.product_type IS NOT DISTINCT FROM c.product_type AND m.origin = b.bucket AND m.target = c.bucket
    WHERE c.step < 12
    GROUP BY c.step, c.product_type, b.bucket
),
latest AS (
    SELECT product_type, loan_id, max_by(bucket, m) AS bucket FROM states GROUP BY product_type, loan_id
),
loans AS (
    SELECT o.product_type, o.exposure, coalesce(s.bucket, 'Current') AS bucket
    FROM (SELECT product_type, loan_id, sum(amount_due) - sum(paid) AS exposure FROM owned GROUP BY product_type, loan_id) o
    LEFT JOIN latest s ON s.loan_id = o.loan_id AND s.product_type IS NOT DISTINCT FROM o.product_type
)
SELECT l.product_type, l.bucket AS delinquency_bucket, count(*) AS loans, sum(l.exposure)::DECIMAL(20,2) AS exposure,
       any_value(c.chance) AS default_probability, sum(l.exposure)::DOUBLE * any_value(c.chance) AS expected_loss
FROM loans l
JOIN chances c ON c.step = 12 AND c.product_type IS NOT DISTINCT FROM l.product_type AND c.bucket = l.bucket
WHERE l.exposure > 0
GROUP BY l.product_type, l.bucket
