-- Each loan amount as dollar text with thousands separators and cents.
SELECT application_id, CASE WHEN loan_amount IS NULL THEN NULL ELSE '$' || format('{:,.2f}', loan_amount) END AS amount_text
FROM loan_applications
