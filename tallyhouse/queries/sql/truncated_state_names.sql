WITH full_names AS (SELECT DISTINCT name_key AS full_key FROM ($national_file_counts))
SELECT name_key, row_count, total_count, count(*) AS candidates, if(count(*) = 1, min(full_key), NULL) AS full_name_key
FROM (
    SELECT name_key, count(*) AS row_count, sum(name_count)::BIGINT AS total_count
    FROM ($judged_state_lines)
    WHERE reason IS NULL
    GROUP BY name_key
) JOIN full_names ON name_key = rtrim(full_key[:15], ' ')
WHERE NOT EXISTS (SELECT 1 FROM full_names WHERE full_key = name_key)
GROUP BY 1, 2, 3
