WITH years AS (
    SELECT *, report_year - row_number() OVER history AS run_id,
           report_year - lag(report_year) OVER history - 1 AS absence,
           2 * sum(name_count) OVER history >= sum(name_count) OVER (PARTITION BY first_name_id, gender) AS past_half
    FROM stored_year_facts
    WHERE name_count >= 1
    WINDOW history AS (PARTITION BY first_name_id, gender ORDER BY report_year)
)
SELECT first_name_id, gender, count(*)::INT AS years_reported,
       first(report_year ORDER BY name_count DESC, report_year) AS peak_year, max(name_count) AS peak_count,
       min(report_year) FILTER (past_half) AS median_year, max(run)::INT AS longest_run,
       coalesce(max(absence), 0) AS longest_absence
FROM (SELECT *, count(*) OVER (PARTITION BY first_name_id, gender, run_id) AS run FROM years)
GROUP BY 1, 2
