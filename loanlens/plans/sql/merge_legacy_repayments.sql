-- One row per legacy repayment id: the latest arrival, then file name, then line number wins.
WITH split AS (
    SELECT file_name, line_number, arrived_at, text, string_split(text, ',') AS f
    FROM (SELECT file_name, line_number, arrived_at, regexp_replace(line, '\r$', '') AS text
          FROM legacy_export_lines l
          WHERE starts_with(file_name, 'loan_repayments_'))
    WHERE line_number <> 1 AND text <> ''
),
records AS (
SELECT nullif(nullif(f[1], ''), '\N') AS repayment_id,
       nullif(nullif(f[2], ''), '\N') AS loan_id,
       nullif(nullif(f[3], ''), '\N') AS repayment_date,
       CASE WHEN regexp_full_match(nullif(nullif(f[4], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(nullif(nullif(f[4], ''), '\N') AS DECIMAL(10,2)) END AS amount_due,
       CASE WHEN regexp_full_match(nullif(nullif(f[5], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(nullif(nullif(f[5], ''), '\N') AS DECIMAL(10,2)) END AS amount_paid,
       nullif(nullif(f[6], ''), '\N') AS payment_status,
       CASE WHEN regexp_full_match(nullif(nullif(f[7], ''), '\N'), '-?[0-9]+') THEN TRY_CAST(nullif(nullif(f[7], ''), '\N') AS INTEGER) END AS days_past_due, arrived_at, file_name, line_number
FROM split WHERE len(f) = 7
)
SELECT repayment_id, loan_id, repayment_date, amount_due, amount_paid, payment_status, days_past_due
FROM records
WHERE repayment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repayment_id ORDER BY arrived_at DESC, file_name DESC, line_number DESC) = 1
