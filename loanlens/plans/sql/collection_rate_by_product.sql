-- Money due versus money collected on approved loans, per product.
WITH pairs AS (
    SELECT a.product_type, r.amount_due, r.amount_paid
    FROM loan_repayments r JOIN loan_applications a ON a.application_id = r.loan_id AND a.application_status = 'Approved'
),
per_product AS (
    SELECT product_type, COUNT(*) AS repayments, SUM(amount_due) AS amount_due, SUM(amount_paid) AS amount_paid
    FROM pairs GROUP BY product_type
)
SELECT product_type, repayments, amount_due, amount_paid,
       CASE WHEN amount_due = 0 THEN NULL
            ELSE (CASE WHEN amount_paid >= 0
                       THEN (2 * CAST(amount_paid * 100 AS HUGEINT) * 10000 + CAST(amount_due * 100 AS HUGEINT)) // (2 * CAST(amount_due * 100 AS HUGEINT))
                       ELSE -((2 * CAST(-amount_paid * 100 AS HUGEINT) * 10000 + CAST(amount_due * 100 AS HUGEINT)) // (2 * CAST(amount_due * 100 AS HUGEINT))) END) / 100.0
       END AS collection_rate
FROM per_product
