WITH reloaded AS (
    SELECT report_year, state_code, first_name_id, gender, name_count
    FROM ($clean_state_counts) JOIN ($name_ids) USING (name_key)
    WHERE report_year BETWEEN 2015 AND 2019
)
SELECT * FROM reloaded
UNION ALL
SELECT * FROM stored_state_facts ANTI JOIN reloaded USING (report_year)
