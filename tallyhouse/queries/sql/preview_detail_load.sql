SELECT report_year, count(*) FILTER (n = 1) AS fact_rows, count(*) AS births,
       count(*) FILTER (year(birth_stamp) > report_year) AS spilled_births,
       (sum(name_count) FILTER (n = 1) - count(*))::BIGINT AS births_cut_off, max(birth_stamp) AS last_stamp
FROM ($stamped_births)
WHERE report_year BETWEEN 1966 AND 2015
GROUP BY report_year
