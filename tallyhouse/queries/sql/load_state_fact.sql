WITH ids AS (
    SELECT name_key, row_number() OVER (ORDER BY name_key) AS first_name_id
    FROM ($clean_national_counts)
    GROUP BY name_key
)
SELECT report_year, state_code, name_key, gender, first_name_id, name_count
FROM ($clean_state_counts) JOIN ids USING (name_key)
