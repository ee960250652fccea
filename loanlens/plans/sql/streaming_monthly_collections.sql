-- Monthly totals of legacy repayment records that arrived by the end of the month after their due month.
WITH split AS (
    SELECT file_name, line_number, arrived_at, text, string_split(text, ',') AS f
    FROM (SELECT file_name, line_number, arrived_at, regexp_replace(line, '\r$', '') AS text
          FROM (SELECT file_name, line_number, min(arrived_at) AS arrived_at, min(line) AS line
                FROM legacy_export_lines GROUP BY file_name, line_number)
          WHERE starts_with(file_name, 'loan_repayments_'))
    WHERE line_number <> 1 AND text <> ''
),
records AS (
    SELECT CASE WHEN regexp_full_match(nullif(nullif(f[3], ''), '\N'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(nullif(nullif(f[3], ''), '\N') AS DATE) END AS due,
           CASE WHEN regexp_full_match(nullif(nullif(f[4], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?')
                THEN TRY_CAST(nullif(nullif(f[4], ''), '\N') AS DECIMAL(10,2)) END AS amount_due,
           CASE WHEN regexp_full_match(nullif(nullif(f[5], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?')
                THEN TRY_CAST(nullif(nullif(f[5], ''), '\N') AS DECIMAL(10,2)) END AS amount_paid,
           arrived_at
    FROM split WHERE len(f) = 7
)
SELECT strftime(due, '%Y-%m') AS month, COUNT(*) AS records, SUM(amount_due) AS amount_due, SUM(amount_paid) AS amount_paid
FROM records
WHERE due IS NOT NULL AND arrived_at < CAST(date_trunc('month', due) + INTERVAL 2 MONTH AS TIMESTAMPTZ)
GROUP BY 1
