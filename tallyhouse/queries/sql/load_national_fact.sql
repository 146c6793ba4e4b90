SELECT report_year, name_key, gender, dense_rank() OVER (ORDER BY name_key) AS first_name_id, name_count
FROM ($clean_national_counts)
