-- Scheduled against recorded installments per loan and day, where they differ.
WITH scheduled AS (
    SELECT application_id AS loan_id, disbursement_date + CAST(30 * i AS INTEGER) AS repayment_date,
           sum(CAST(((2 * CAST(loan_amount * 100 AS HUGEINT) + 12) // 24) / 100.0 AS DECIMAL(10,2))) AS scheduled_due
    FROM (SELECT DISTINCT application_id, disbursement_date, loan_amount
          FROM loan_applications
          WHERE application_status = 'Approved' AND disbursement_date IS NOT NULL), range(1, 13) installments(i)
    GROUP BY ALL
),
recorded AS (
    SELECT loan_id, repayment_date, sum(amount_due) AS recorded_due
    FROM (SELECT DISTINCT repayment_id, loan_id, repayment_date, amount_due FROM loan_repayments) GROUP BY ALL
)
SELECT loan_id, repayment_date,
       CASE WHEN recorded_due IS NULL THEN 'missing' WHEN scheduled_due IS NULL THEN 'unexpected' ELSE 'amount' END AS finding,
       scheduled_due, recorded_due
FROM scheduled FULL JOIN recorded USING (loan_id, repayment_date)
WHERE scheduled_due IS DISTINCT FROM recorded_due
