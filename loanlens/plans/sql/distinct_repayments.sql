-- The repayments table with exact repeated rows removed.
SELECT DISTINCT * FROM loan_repayments
