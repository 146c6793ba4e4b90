SELECT first_name, gender, name_count, coalesce(n.report_year, file_year) AS report_year, source_file,
       n.report_year IS NULL AS was_filled
FROM ($national_with_file_year) AS n
WHERE coalesce(n.report_year, file_year) IS NOT NULL
