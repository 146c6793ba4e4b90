SELECT report_year, state_code, first_name_id, gender, birth_stamp, year(birth_stamp)::INT AS birth_year,
       row_number() OVER (
           ORDER BY report_year, birth_stamp, least(name_count, 10000000) DESC, state_code, first_name_id, gender
       ) AS birth_id
FROM ($stamped_births)
WHERE report_year BETWEEN 1966 AND 2015
