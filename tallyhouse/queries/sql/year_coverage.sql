WITH years(table_name, y) AS (
    SELECT 'stored_year_facts', report_year FROM stored_year_facts
    UNION ALL SELECT 'stored_state_facts', report_year FROM stored_state_facts
    UNION ALL SELECT 'national_counts', report_year FROM national_counts
    UNION ALL SELECT 'state_counts', birth_year FROM state_counts
    UNION ALL SELECT 'stored_births', year(birth_stamp)::INT FROM stored_births
    UNION ALL
    SELECT unnest(['stored_year_facts', 'stored_state_facts', 'national_counts', 'state_counts', 'stored_births']), NULL
)
SELECT table_name, min(y) AS first_year, max(y) AS last_year, count(DISTINCT y) AS year_count,
       table_name || ': ' || min(y) || ' to ' || max(y) AS summary
FROM years
GROUP BY table_name
