-- Rows loaded, lines quarantined and distinct files per legacy table; redelivered files counted once.
SELECT 'customers' AS table_name,
       COUNT(*) FILTER (WHERE len(string_split(text, ',')) = 8) AS loaded_rows,
       COUNT(*) FILTER (WHERE len(string_split(text, ',')) <> 8) AS quarantined_lines,
       (SELECT COUNT(DISTINCT file_name) FROM legacy_export_lines WHERE starts_with(file_name, 'customers_')) AS files
FROM (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text
      FROM (SELECT DISTINCT file_name, line_number, line FROM legacy_export_lines)
      WHERE starts_with(file_name, 'customers_'))
WHERE line_number <> 1 AND text <> ''
UNION ALL
SELECT 'loan_applications' AS table_name,
       COUNT(*) FILTER (WHERE len(string_split(text, ',')) = 10) AS loaded_rows,
       COUNT(*) FILTER (WHERE len(string_split(text, ',')) <> 10) AS quarantined_lines,
       (SELECT COUNT(DISTINCT file_name) FROM legacy_export_lines WHERE starts_with(file_name, 'loan_applications_')) AS files
FROM (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text
      FROM (SELECT DISTINCT file_name, line_number, line FROM legacy_export_lines)
      WHERE starts_with(file_name, 'loan_applications_'))
WHERE line_number <> 1 AND text <> ''
UNION ALL
SELECT 'loan_repayments' AS table_name,
       COUNT(*) FILTER (WHERE len(string_split(text, ',')) = 7) AS loaded_rows,
       COUNT(*) FILTER (WHERE len(string_split(text, ',')) <> 7) AS quarantined_lines,
       (SELECT COUNT(DISTINCT file_name) FROM legacy_export_lines WHERE starts_with(file_name, 'loan_repayments_')) AS files
FROM (SELECT file_name, line_number, regexp_replace(line, '\r$', '') AS text
      FROM (SELECT DISTINCT file_name, line_number, line FROM legacy_export_lines)
      WHERE starts_with(file_name, 'loan_repayments_'))
WHERE line_number <> 1 AND text <> ''
