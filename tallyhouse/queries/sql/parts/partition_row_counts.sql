-- The columns of storage_report that do not depend on the file format.
SELECT *, count(*) AS row_count
FROM (
    SELECT 'stored_births' AS table_name, partition_id FROM ($ranged_births)
    UNION ALL SELECT 'state_list', 1 FROM state_list
    UNION ALL SELECT 'stored_names', 1 FROM stored_names
    UNION ALL SELECT 'stored_year_facts', 1 FROM stored_year_facts
    UNION ALL SELECT 'stored_state_facts', 1 FROM stored_state_facts
)
GROUP BY 1, 2
