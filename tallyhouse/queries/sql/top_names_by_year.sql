SELECT report_year, gender, first_name_id, first_name, name_count,
       rank() OVER (PARTITION BY report_year, gender ORDER BY name_count DESC)::INT AS name_rank,
       name_count / sum(name_count) OVER (PARTITION BY report_year, gender) AS birth_share
FROM stored_year_facts LEFT JOIN stored_names USING (first_name_id)
WHERE name_count >= 1
QUALIFY name_rank <= 10
