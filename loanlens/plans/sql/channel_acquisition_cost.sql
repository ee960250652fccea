-- Marketing cost per approved loan and approved dollars per marketing dollar, per channel and product.
WITH cells AS (
    SELECT application_channel, product_type, COUNT(*) AS applications,
           COUNT(*) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'approved') AS approved,
           SUM(marketing_cost) AS marketing_cost,
           COALESCE(SUM(loan_amount) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'approved'), 0) AS approved_amount
    FROM loan_applications
    GROUP BY 1, 2
)
SELECT *, CASE WHEN approved > 0 THEN round(marketing_cost / approved, 2) END AS cost_per_approval,
       CASE WHEN marketing_cost <> 0 THEN round(approved_amount / marketing_cost, 2) END AS approved_per_marketing_dollar
FROM cells
