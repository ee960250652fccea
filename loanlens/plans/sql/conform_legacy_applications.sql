-- Legacy applications in the typed 12-column layout.
WITH split AS (
    SELECT file_name, line_number, arrived_at, text, string_split(text, ',') AS f
    FROM (SELECT file_name, line_number, arrived_at, regexp_replace(line, '\r$', '') AS text
          FROM (SELECT file_name, line_number, min(arrived_at) AS arrived_at, min(line) AS line
          FROM legacy_export_lines GROUP BY file_name, line_number) l
          WHERE starts_with(file_name, 'loan_applications_'))
    WHERE line_number <> 1 AND text <> ''
),
legacy AS (
SELECT nullif(nullif(f[1], ''), '\N') AS application_id,
       nullif(nullif(f[2], ''), '\N') AS customer_id,
       nullif(nullif(f[3], ''), '\N') AS application_date,
       nullif(nullif(f[4], ''), '\N') AS product_type,
       CASE WHEN regexp_full_match(nullif(nullif(f[5], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(nullif(nullif(f[5], ''), '\N') AS DECIMAL(10,2)) END AS loan_amount,
       nullif(nullif(f[6], ''), '\N') AS application_status,
       nullif(nullif(f[7], ''), '\N') AS application_channel,
       CASE WHEN regexp_full_match(nullif(nullif(f[8], ''), '\N'), '-?[0-9]+(\.[0-9]{0,2})?') THEN TRY_CAST(nullif(nullif(f[8], ''), '\N') AS DECIMAL(10,2)) END AS marketing_cost,
       nullif(nullif(f[9], ''), '\N') AS approval_date,
       nullif(nullif(f[10], ''), '\N') AS disbursement_date
FROM split WHERE len(f) = 10
)
SELECT application_id, customer_id, CASE WHEN regexp_full_match(application_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(application_date AS DATE) END AS application_date, product_type,
       CAST(NULL AS VARCHAR) AS sub_product, loan_amount, CAST(NULL AS VARCHAR) AS description, application_status,
       CASE WHEN regexp_full_match(approval_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(approval_date AS DATE) END AS approval_date, CASE WHEN regexp_full_match(disbursement_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(disbursement_date AS DATE) END AS disbursement_date,
       application_channel, marketing_cost
FROM legacy
