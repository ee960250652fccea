-- Month-end positions of approved loans by comparing every month with all repayments up to it.
WITH current_repayments AS (
    SELECT DISTINCT * FROM loan_repayments
    QUALIFY row_number() OVER (
        PARTITION BY repayment_id ORDER BY days_past_due DESC NULLS LAST, amount_paid, repayment_date DESC,
        amount_due DESC, loan_id DESC) = 1
),
loans AS (
    SELECT loan_id, date_trunc('month', min(repayment_date)) AS first_month,
           date_trunc('month', max(repayment_date)) AS last_month, sum(amount_due) AS whole_due
    FROM current_repayments
    WHERE loan_id IN (SELECT application_id FROM loan_applications WHERE application_status = 'Approved')
    GROUP BY loan_id
),
months AS (
    SELECT loan_id, whole_due, last_day(CAST(unnest(range(first_month, last_month + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM loans
)
SELECT m.loan_id, m.month_end, sum(amount_due) AS due_to_date, sum(amount_paid) AS paid_to_date,
       sum(amount_due) - sum(amount_paid) AS arrears, any_value(whole_due) - sum(amount_paid) AS outstanding,
       min(repayment_date) FILTER (WHERE amount_paid < amount_due) AS oldest_unpaid
FROM months m JOIN current_repayments r ON r.loan_id = m.loan_id AND r.repayment_date <= m.month_end
GROUP BY m.loan_id, m.month_end
