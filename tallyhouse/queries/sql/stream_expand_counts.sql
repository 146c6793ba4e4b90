SELECT year(birth_stamp)::INT AS birth_year, state_code, gender, count(*) AS births, count(*) AS distinct_ids,
       count(DISTINCT first_name_id) AS distinct_names, max(birth_stamp) AS last_stamp
FROM ($stamped_births)
WHERE report_year BETWEEN 1966 AND 2015
GROUP BY 1, 2, 3
