-- Days from application to approval and disbursement on approved applications, per product.
SELECT product_type, COUNT(*) AS approved, COUNT(disbursement_date) AS with_disbursement,
       AVG(approval_date - application_date) AS avg_days_to_approval,
       AVG(disbursement_date - application_date) AS avg_days_to_disbursement,
       MAX(disbursement_date - application_date) AS max_days_to_disbursement
FROM loan_applications
WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'approved'
GROUP BY product_type
