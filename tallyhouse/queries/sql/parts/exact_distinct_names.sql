-- What approx_distinct_names estimates.
SELECT state_code, year(birth_stamp)::INT AS birth_year, count(*) AS births, count(DISTINCT first_name_id) AS names
FROM stored_births
WHERE birth_stamp IS NOT NULL
GROUP BY CUBE (1, 2)
HAVING count(*) > 0
