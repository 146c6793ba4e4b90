WITH births AS (
    SELECT *, row_number() OVER (ORDER BY report_year, birth_stamp) AS birth_id
    FROM ($stamped_births)
    WHERE report_year BETWEEN 1966 AND 2015
)
SELECT p::INT AS partition_id, count(birth_id) AS row_count, count(DISTINCT first_name_id) AS name_ids,
       min(birth_stamp) AS first_stamp, max(birth_stamp) AS last_stamp,
       min(birth_id) AS first_birth_id, max(birth_id) AS last_birth_id
FROM generate_series(1, 56) AS ranges(p) LEFT JOIN births ON p = least(year(birth_stamp) - 1964, 56)
GROUP BY p
