WITH keys AS (
    SELECT file_name, reason, count(*) AS lines FROM ($judged_year_lines) GROUP BY file_name, reason, name_key, gender
    UNION ALL
    SELECT file_name, reason, count(*) FROM ($judged_state_lines)
    GROUP BY file_name, reason, state_code, gender, birth_year, name_key
), files AS (
    SELECT file_name, coalesce(sum(lines), 0)::BIGINT AS line_count,
           coalesce(sum(lines) FILTER (reason IS NOT NULL), 0)::BIGINT AS bad_lines,
           count(*) FILTER (reason IS NULL AND lines > 1) AS repeated_keys
    FROM ($expected_files) LEFT JOIN keys USING (file_name)
    GROUP BY file_name
)
SELECT *, CASE WHEN line_count = 0 THEN 'missing' WHEN bad_lines > 10 THEN 'too_many_bad'
               WHEN repeated_keys > 0 THEN 'repeated_key' ELSE 'ok' END AS verdict
FROM files
