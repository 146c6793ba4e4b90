WITH stored AS (
    SELECT report_year, state_code, name_key, gender, sum(name_count)::BIGINT AS old_count
    FROM stored_state_facts JOIN ($keyed_names) USING (first_name_id)
    GROUP BY 1, 2, 3, 4
), incoming AS (
    SELECT birth_year AS report_year, state_code, lower(rtrim(first_name, ' ')) AS name_key, gender,
           max(name_count)::BIGINT AS new_count
    FROM state_counts
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT report_year, state_code, name_key, gender,
       CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS status,
       old_count, new_count
FROM stored FULL JOIN incoming USING (report_year, state_code, name_key, gender)
WHERE old_count IS DISTINCT FROM new_count
