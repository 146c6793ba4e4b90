-- The good lines of the national files of 1880 to 2017, one per key.
SELECT report_year, name_key, gender, min(first_name) AS first_name, max(name_count) AS name_count
FROM ($judged_year_lines)
WHERE reason IS NULL AND report_year BETWEEN 1880 AND 2017
GROUP BY 1, 2, 3
