WITH cells(table_name, column_name, bad_value, declared_width) AS (
    SELECT 'national_counts', 'first_name', first_name, 255 FROM national_counts
    UNION ALL SELECT 'national_counts', 'gender', gender, 1 FROM national_counts
    UNION ALL SELECT 'state_counts', 'state_code', state_code, 2 FROM state_counts
    UNION ALL SELECT 'state_counts', 'gender', gender, 1 FROM state_counts
    UNION ALL SELECT 'state_counts', 'first_name', first_name, 15 FROM state_counts
)
SELECT table_name, column_name, bad_value, length(rtrim(bad_value, ' '))::INT AS value_length, declared_width,
       count(*) AS row_count
FROM cells
WHERE length(rtrim(bad_value, ' ')) > declared_width
GROUP BY 1, 2, 3, 4, 5
