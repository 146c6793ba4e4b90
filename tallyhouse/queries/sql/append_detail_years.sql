WITH appended AS (
    SELECT report_year, birth_stamp,
           (SELECT coalesce(max(birth_id), 0) FROM stored_births)
               + row_number() OVER (ORDER BY report_year, birth_stamp) AS birth_id
    FROM ($stamped_births)
    WHERE report_year IN (2016, 2017)
)
SELECT report_year, birth_stamp, count(*) AS row_count, min(birth_id) AS first_birth_id, max(birth_id) AS last_birth_id
FROM appended
GROUP BY 1, 2
