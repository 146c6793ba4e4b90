WITH orphans(table_name, column_name, missing_value) AS (
    SELECT 'stored_year_facts', 'first_name_id', first_name_id::VARCHAR
    FROM stored_year_facts ANTI JOIN stored_names USING (first_name_id)
    UNION ALL
    SELECT 'stored_state_facts', 'first_name_id', first_name_id::VARCHAR
    FROM stored_state_facts ANTI JOIN stored_names USING (first_name_id)
    UNION ALL
    SELECT 'stored_births', 'first_name_id', first_name_id::VARCHAR
    FROM stored_births ANTI JOIN stored_names USING (first_name_id)
    UNION ALL
    SELECT 'stored_state_facts', 'state_code', state_code
    FROM stored_state_facts ANTI JOIN state_list USING (state_code)
    UNION ALL
    SELECT 'stored_births', 'state_code', state_code FROM stored_births ANTI JOIN state_list USING (state_code)
)
SELECT *, count(*) AS orphan_rows FROM orphans GROUP BY 1, 2, 3
