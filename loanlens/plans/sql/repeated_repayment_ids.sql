-- Repayment ids held by more than one row, with the number of distinct versions.
SELECT k.repayment_id, k.occurrences, d.versions, d.versions > 1 AS conflicting, k.max_days_past_due, k.min_amount_paid
FROM (SELECT repayment_id, COUNT(*) AS occurrences, MAX(days_past_due) AS max_days_past_due, MIN(amount_paid) AS min_amount_paid
      FROM loan_repayments WHERE repayment_id IS NOT NULL GROUP BY repayment_id HAVING COUNT(*) > 1) k
JOIN (SELECT repayment_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM loan_repayments) GROUP BY repayment_id) d
  ON d.repayment_id = k.repayment_id
