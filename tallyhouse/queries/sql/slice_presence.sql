WITH years AS (SELECT y::INT AS y FROM generate_series(1880, 2017) AS series(y)), slices AS (
    SELECT 'national_counts' AS table_name, '' AS state_code, y AS report_year,
           (SELECT count(*) FROM national_counts AS n WHERE n.report_year = y) AS row_count
    FROM years
    UNION ALL
    SELECT 'state_counts', s.state_code, y,
           (SELECT count(*) FROM state_counts AS c WHERE c.birth_year = y AND c.state_code = s.state_code)
    FROM state_list AS s, years
)
SELECT *, row_count > 0 AS is_present FROM slices
