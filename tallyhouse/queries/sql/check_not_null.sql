SELECT * FROM (
    SELECT 'national_counts' AS table_name, NULL::VARCHAR AS state_code, report_year, first_name, gender, name_count,
           concat_ws(',', if(first_name IS NULL, 'first_name', NULL), if(gender IS NULL, 'gender', NULL),
                     if(name_count IS NULL, 'name_count', NULL),
                     if(report_year IS NULL, 'report_year', NULL)) AS null_columns
    FROM national_counts
    UNION ALL
    SELECT 'state_counts', state_code, birth_year, first_name, gender, name_count,
           concat_ws(',', if(birth_year IS NULL, 'birth_year', NULL), if(first_name IS NULL, 'first_name', NULL),
                     if(gender IS NULL, 'gender', NULL), if(name_count IS NULL, 'name_count', NULL),
                     if(state_code IS NULL, 'state_code', NULL))
    FROM state_counts
)
WHERE null_columns <> ''
