SELECT name_key, row_number() OVER (ORDER BY min(report_year) > 2017, name_key) AS first_name_id,
       min(report_year) AS first_report_year, max(report_year) AS last_report_year,
       sum(name_count)::BIGINT AS total_name_count, count(*) AS fact_rows,
       CASE WHEN min(report_year) > 2017 THEN 'new' WHEN max(report_year) <= 2017 THEN 'unchanged'
            ELSE 'updated' END AS status
FROM ($clean_national_counts)
WHERE report_year BETWEEN 1880 AND 2019
GROUP BY name_key
