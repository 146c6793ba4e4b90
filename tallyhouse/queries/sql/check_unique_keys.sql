WITH keys AS (
    SELECT 'national_counts' AS table_name, '' AS state_code, report_year, first_name, gender, name_count
    FROM national_counts
    UNION ALL
    SELECT 'state_counts', state_code, birth_year, first_name, gender, name_count FROM state_counts
)
SELECT table_name, state_code, report_year, lower(rtrim(first_name, ' ')) AS name_key, gender,
       count(*) AS row_count, min(name_count) AS min_count, max(name_count) AS max_count
FROM keys
WHERE COLUMNS(* EXCLUDE (name_count)) IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) > 1
