-- Row counts read through the registered tables; every nested file is read.
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL
SELECT 'loan_applications' AS table_name, COUNT(*) AS row_count FROM loan_applications
UNION ALL
SELECT 'loan_repayments' AS table_name, COUNT(*) AS row_count FROM loan_repayments
