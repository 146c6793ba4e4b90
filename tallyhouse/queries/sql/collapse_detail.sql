SELECT year(birth_stamp)::INT AS report_year, state_code, first_name_id, gender, count(*) AS name_count
FROM stored_births
WHERE birth_stamp IS NOT NULL
GROUP BY 1, 2, 3, 4
