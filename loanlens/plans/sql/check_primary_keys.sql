-- Primary-key values that are NULL or held by more than one row, per table.
SELECT 'customers' AS table_name, k.customer_id AS key_value, k.occurrences, d.distinct_rows
FROM (SELECT customer_id, COUNT(*) AS occurrences FROM customers GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL) k
JOIN (SELECT customer_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id) d
  ON d.customer_id IS NOT DISTINCT FROM k.customer_id
UNION ALL
SELECT 'loan_applications' AS table_name, k.application_id AS key_value, k.occurrences, d.distinct_rows
FROM (SELECT application_id, COUNT(*) AS occurrences FROM loan_applications GROUP BY application_id HAVING COUNT(*) > 1 OR application_id IS NULL) k
JOIN (SELECT application_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM loan_applications) GROUP BY application_id) d
  ON d.application_id IS NOT DISTINCT FROM k.application_id
UNION ALL
SELECT 'loan_repayments' AS table_name, k.repayment_id AS key_value, k.occurrences, d.distinct_rows
FROM (SELECT repayment_id, COUNT(*) AS occurrences FROM loan_repayments GROUP BY repayment_id HAVING COUNT(*) > 1 OR repayment_id IS NULL) k
JOIN (SELECT repayment_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM loan_repayments) GROUP BY repayment_id) d
  ON d.repayment_id IS NOT DISTINCT FROM k.repayment_id
UNION ALL
SELECT 'marketing_costs' AS table_name, k.cost_id AS key_value, k.occurrences, d.distinct_rows
FROM (SELECT cost_id, COUNT(*) AS occurrences FROM marketing_costs GROUP BY cost_id HAVING COUNT(*) > 1 OR cost_id IS NULL) k
JOIN (SELECT cost_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM marketing_costs) GROUP BY cost_id) d
  ON d.cost_id IS NOT DISTINCT FROM k.cost_id
