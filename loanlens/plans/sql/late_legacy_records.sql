-- Legacy repayment records delivered in a later month's file than their due month.
WITH split AS (
    SELECT file_name, line_number, arrived_at, text, string_split(text, ',') AS f
    FROM (SELECT file_name, line_number, arrived_at, regexp_replace(line, '\r$', '') AS text
          FROM (SELECT file_name, line_number, min(arrived_at) AS arrived_at, min(line) AS line
          FROM legacy_export_lines GROUP BY file_name, line_number) l
          WHERE starts_with(file_name, 'loan_repayments_'))
    WHERE line_number <> 1 AND text <> ''
),
legacy AS (
SELECT nullif(nullif(f[1], ''), '\N') AS repayment_id,
       nullif(nullif(f[2], ''), '\N') AS loan_id,
       nullif(nullif(f[3], ''), '\N') AS repayment_date,
       CASE WHEN regexp_full_match(nullif(nullif(f[4], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(nullif(nullif(f[4], ''), '\N') AS DECIMAL(10,2)) END AS amount_due,
       CASE WHEN regexp_full_match(nullif(nullif(f[5], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(nullif(nullif(f[5], ''), '\N') AS DECIMAL(10,2)) END AS amount_paid,
       nullif(nullif(f[6], ''), '\N') AS payment_status,
       CASE WHEN regexp_full_match(nullif(nullif(f[7], ''), '\N'), '-?[0-9]+') THEN TRY_CAST(nullif(nullif(f[7], ''), '\N') AS INTEGER) END AS days_past_due, file_name, line_number
FROM split WHERE len(f) = 7
),
dated AS (
    SELECT file_name, line_number, repayment_id, CASE WHEN regexp_full_match(repayment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(repayment_date AS DATE) END AS repayment_date,
           regexp_extract(file_name, '^loan_repayments_([0-9]{6})', 1) AS file_month
    FROM legacy
)
SELECT file_name, line_number, repayment_id, repayment_date, file_month,
       CAST(CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 5, 2) AS INTEGER)
            - (year(repayment_date) * 12 + month(repayment_date)) AS INTEGER) AS months_late
FROM dated
WHERE repayment_date IS NOT NULL AND length(file_month) = 6
  AND CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 5, 2) AS INTEGER)
      > year(repayment_date) * 12 + month(repayment_date)
