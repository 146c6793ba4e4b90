SELECT name_key, row_number() OVER (ORDER BY name_key) AS first_name_id, min(first_name) AS first_name,
       length(min(first_name))::INT AS name_length, min(report_year) AS first_report_year,
       max(report_year) AS last_report_year, sum(name_count)::BIGINT AS total_name_count
FROM ($clean_national_counts)
GROUP BY name_key
