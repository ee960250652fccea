-- Non-canonical status spellings with their meaning and row count.
SELECT 'application_status' AS column_name, application_status AS value, CASE WHEN lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'approved' THEN 'Approved' WHEN lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'rejected' THEN 'Rejected' WHEN lower(regexp_replace(application_status, '^\s+|\s+$', '', 'g')) = 'pending' THEN 'Pending' END AS canonical, COUNT(*) AS rows
FROM loan_applications WHERE application_status IS NULL OR application_status NOT IN ('Approved', 'Rejected', 'Pending') GROUP BY application_status
UNION ALL
SELECT 'payment_status' AS column_name, payment_status AS value, CASE WHEN lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'paid' THEN 'Paid' WHEN lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'late' THEN 'Late' WHEN lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'defaulted' THEN 'Defaulted' END AS canonical, COUNT(*) AS rows
FROM loan_repayments WHERE payment_status IS NULL OR payment_status NOT IN ('Paid', 'Late', 'Defaulted') GROUP BY payment_status
