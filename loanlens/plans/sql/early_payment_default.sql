-- Approved, disbursed loans with a default among their three earliest repayments, per vintage and channel.
WITH current_repayments AS (
    SELECT DISTINCT * FROM loan_repayments
    QUALIFY repayment_id IS NULL OR row_number() OVER (
        PARTITION BY repayment_id ORDER BY days_past_due DESC NULLS LAST, amount_paid,
        repayment_date DESC NULLS LAST, amount_due DESC NULLS LAST, loan_id DESC NULLS LAST,
        payment_status DESC NULLS LAST) = 1
),
firsts AS (
    SELECT loan_id, max(CASE WHEN lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) = 'defaulted' THEN 1 ELSE 0 END) AS epd
    FROM (SELECT loan_id, payment_status,
                 row_number() OVER (PARTITION BY loan_id ORDER BY repayment_date ASC NULLS LAST, repayment_id ASC NULLS LAST,
                                            payment_status ASC NULLS LAST, days_past_due ASC NULLS LAST) AS n
          FROM current_repayments)
    WHERE n <= 3
    GROUP BY loan_id
),
loans AS (
    SELECT DISTINCT application_id, strftime(disbursement_date, '%Y-%m') AS vintage, application_channel
    FROM loan_applications
    WHERE application_status = 'Approved' AND disbursement_date IS NOT NULL
)
SELECT l.vintage, l.application_channel, COUNT(DISTINCT l.application_id) AS loans,
       COUNT(DISTINCT CASE WHEN f.epd = 1 THEN l.application_id END) AS early_defaults,
       round(COUNT(DISTINCT CASE WHEN f.epd = 1 THEN l.application_id END)::DOUBLE / COUNT(DISTINCT l.application_id) * 100, 2) AS early_default_rate
FROM loans l JOIN firsts f ON f.loan_id = l.application_id
GROUP BY 1, 2
