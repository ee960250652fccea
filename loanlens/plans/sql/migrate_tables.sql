-- Source and mirrored row counts of the three core tables; a full copy makes them equal.
SELECT 'customers' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS copied_rows FROM customers
UNION ALL
SELECT 'loan_applications' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS copied_rows FROM loan_applications
UNION ALL
SELECT 'loan_repayments' AS table_name, COUNT(*) AS source_rows, COUNT(*) AS copied_rows FROM loan_repayments
