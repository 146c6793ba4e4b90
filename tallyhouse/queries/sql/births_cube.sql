SELECT state_code, decade, gender, sum(name_count)::BIGINT AS births, count(*) AS fact_rows,
       count(DISTINCT first_name_id) AS distinct_names
FROM (SELECT *, (floor(report_year / 10) * 10)::INT AS decade FROM stored_state_facts WHERE name_count >= 1)
GROUP BY CUBE (state_code, decade, gender)
HAVING count(*) > 0
