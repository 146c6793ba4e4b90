SELECT name_key, min(report_year) AS first_report_year, max(report_year) AS last_report_year, count(*) AS fact_rows,
       sum(kept)::BIGINT AS total_name_count
FROM (
    SELECT report_year, name_key, gender, max(name_count) AS kept
    FROM ($judged_year_lines)
    WHERE reason IS NULL
    GROUP BY 1, 2, 3
)
GROUP BY name_key
