SELECT birth_year AS report_year, state_code, first_name_id, gender, name_count
FROM ($state_file_counts) JOIN ($name_ids) USING (name_key)
