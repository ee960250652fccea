-- Legacy export lines whose field count differs from their table's.
SELECT file_name, line_number, text AS line, 8 AS expected_fields, len(f) AS found_fields, 'field_count' AS reason
FROM (SELECT file_name, line_number, text, string_split(text, ',') AS f
      FROM (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text
            FROM (SELECT DISTINCT file_name, line_number, line FROM legacy_export_lines)
            WHERE starts_with(file_name, 'customers_'))
      WHERE line_number <> 1 AND text <> '')
WHERE len(f) <> 8
UNION ALL
SELECT file_name, line_number, text AS line, 10 AS expected_fields, len(f) AS found_fields, 'field_count' AS reason
FROM (SELECT file_name, line_number, text, string_split(text, ',') AS f
      FROM (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text
            FROM (SELECT DISTINCT file_name, line_number, line FROM legacy_export_lines)
            WHERE starts_with(file_name, 'loan_applications_'))
      WHERE line_number <> 1 AND text <> '')
WHERE len(f) <> 10
UNION ALL
SELECT file_name, line_number, text AS line, 7 AS expected_fields, len(f) AS found_fields, 'field_count' AS reason
FROM (SELECT file_name, line_number, text, string_split(text, ',') AS f
      FROM (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text
            FROM (SELECT DISTINCT file_name, line_number, line FROM legacy_export_lines)
            WHERE starts_with(file_name, 'loan_repayments_'))
      WHERE line_number <> 1 AND text <> '')
WHERE len(f) <> 7
