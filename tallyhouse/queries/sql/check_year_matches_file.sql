SELECT source_file, report_year, file_year, count(*) AS row_count
FROM ($national_with_file_year)
WHERE report_year <> file_year
GROUP BY 1, 2, 3
