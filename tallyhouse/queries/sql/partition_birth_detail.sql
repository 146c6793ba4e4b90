SELECT birth_id, birth_stamp, year(birth_stamp)::INT AS birth_year, state_code, first_name_id, gender, partition_id
FROM ($ranged_births)
