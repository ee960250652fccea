-- Outstanding principal of approved loans and the share 30+ days at risk, per product.
WITH current_repayments AS (
    SELECT DISTINCT * FROM loan_repayments
    QUALIFY repayment_id IS NULL OR row_number() OVER (
        PARTITION BY repayment_id ORDER BY days_past_due DESC NULLS LAST, amount_paid,
        repayment_date DESC NULLS LAST, amount_due DESC NULLS LAST, loan_id DESC NULLS LAST,
        payment_status DESC NULLS LAST) = 1
),
per_loan AS (
    SELECT loan_id, SUM(amount_paid) AS paid, MAX(coalesce(days_past_due, 0)) AS worst
    FROM current_repayments GROUP BY loan_id
),
loans AS (
    SELECT a.product_type,
           greatest(a.loan_amount - coalesce(p.paid, 0), 0) AS outstanding,
           coalesce(p.worst, 0) >= 30 AS at_risk
    FROM (SELECT DISTINCT application_id, product_type, loan_amount FROM loan_applications
          WHERE application_status = 'Approved') a
    LEFT JOIN per_loan p ON p.loan_id = a.application_id
),
per_product AS (
    SELECT product_type, COUNT(*) AS loans, COUNT(*) FILTER (WHERE at_risk) AS loans_at_risk,
           SUM(outstanding) AS outstanding,
           COALESCE(SUM(outstanding) FILTER (WHERE at_risk), 0) AS outstanding_at_risk
    FROM loans GROUP BY product_type
)
SELECT *, CASE WHEN outstanding = 0 THEN NULL
               ELSE ((2 * CAST(outstanding_at_risk * 100 AS HUGEINT) * 10000 + CAST(outstanding * 100 AS HUGEINT))
                     // (2 * CAST(outstanding * 100 AS HUGEINT))) / 100.0 END AS par_rate
FROM per_product
