-- The columns of forecast_name_counts that are not learned.
SELECT first_name_id, gender, max(name_count) FILTER (report_year = 2016) AS last_count,
       coalesce(max(name_count) FILTER (report_year = 2017), 0) AS actual_count
FROM stored_year_facts
WHERE name_count >= 1
GROUP BY 1, 2
HAVING last_count IS NOT NULL
