WITH active AS (
    SELECT report_year, sum(name_count) AS births, list(report_year) OVER (PARTITION BY first_name_id) AS years
    FROM stored_year_facts
    WHERE name_count >= 1
    GROUP BY first_name_id, report_year
)
SELECT report_year, count(*) AS active_names, count(*) FILTER (report_year = list_min(years)) AS debuts,
       count(*) FILTER (list_contains(years, report_year - 1)) AS continued,
       active_names - debuts - continued AS returned, count(*) FILTER (report_year = list_max(years)) AS last_seen,
       coalesce(sum(births) FILTER (report_year = list_min(years)), 0)::BIGINT AS debut_births
FROM active
GROUP BY report_year
