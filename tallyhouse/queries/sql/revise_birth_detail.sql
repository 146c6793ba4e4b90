WITH before AS (
    SELECT * EXCLUDE (birth_year) FROM ($load_birth_detail)
), after AS (
    SELECT report_year, state_code, first_name_id, gender,
           make_timestamp(report_year, 1, 1, 0, 0, 0) + to_minutes(n * 51 // 10) AS birth_stamp
    FROM (
        SELECT *, unnest(generate_series(1, least(name_count, 10000000))) AS n
        FROM ($apply_count_revisions)
        WHERE report_year BETWEEN 1966 AND 2015
    )
)
SELECT * EXCLUDE (birth_id), 'removed' AS status, birth_id
FROM before ANTI JOIN after USING (report_year, state_code, first_name_id, gender, birth_stamp)
UNION ALL
SELECT *, 'added',
       (SELECT count(*) FROM before)
       + row_number() OVER (ORDER BY report_year, birth_stamp, state_code, first_name_id, gender)
FROM after ANTI JOIN before USING (report_year, state_code, first_name_id, gender, birth_stamp)
