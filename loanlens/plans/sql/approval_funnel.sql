-- Applications per product split by decision, with the approval rate.
SELECT product_type, COUNT(*) AS applications,
       COUNT(*) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'approved') AS approved,
       COUNT(*) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'rejected') AS rejected,
       COUNT(*) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'pending') AS pending,
       COUNT(*) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) IS NULL OR lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) NOT IN ('approved', 'rejected', 'pending')) AS other,
       round((COUNT(*) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'approved'))::DOUBLE / COUNT(*) * 100, 2) AS approval_rate,
       SUM(loan_amount) AS requested_amount,
       COALESCE(SUM(loan_amount) FILTER (WHERE lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'approved'), 0) AS approved_amount
FROM loan_applications
GROUP BY product_type
