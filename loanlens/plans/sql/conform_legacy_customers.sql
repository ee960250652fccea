-- Legacy customers in the typed layout.
WITH split AS (
    SELECT file_name, line_number, arrived_at, text, string_split(text, ',') AS f
    FROM (SELECT file_name, line_number, arrived_at, regexp_replace(line, '\r$', '') AS text
          FROM (SELECT file_name, line_number, min(arrived_at) AS arrived_at, min(line) AS line
          FROM legacy_export_lines GROUP BY file_name, line_number) l
          WHERE starts_with(file_name, 'customers_'))
    WHERE line_number <> 1 AND text <> ''
),
legacy AS (
SELECT nullif(nullif(f[1], ''), '\N') AS customer_id,
       nullif(nullif(f[2], ''), '\N') AS first_name,
       nullif(nullif(f[3], ''), '\N') AS last_name,
       nullif(nullif(f[4], ''), '\N') AS date_of_birth,
       nullif(nullif(f[5], ''), '\N') AS email,
       nullif(nullif(f[6], ''), '\N') AS phone,
       nullif(nullif(f[7], ''), '\N') AS registration_date,
       nullif(nullif(f[8], ''), '\N') AS life_event
FROM split WHERE len(f) = 8
)
SELECT customer_id, first_name, last_name, CASE WHEN regexp_full_match(date_of_birth, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth, email,
       phone AS phone_number, CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(registration_date AS DATE) END AS creation_date, life_event
FROM legacy
