-- The good lines of the listed states' files, one per key.
SELECT state_code, birth_year, name_key, gender, min(first_name) AS first_name, max(name_count) AS name_count
FROM ($judged_state_lines)
WHERE reason IS NULL
GROUP BY 1, 2, 3, 4
