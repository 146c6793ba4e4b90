WITH national AS (
    SELECT report_year, first_name_id, gender, name_count AS national_count
    FROM stored_year_facts SEMI JOIN stored_state_facts USING (report_year)
), states AS (
    SELECT report_year, first_name_id, gender, sum(name_count)::BIGINT AS total, count(*) AS fact_rows
    FROM stored_state_facts
    GROUP BY 1, 2, 3
)
SELECT report_year, first_name_id, gender, national_count, coalesce(total, 0) AS state_total,
       coalesce(fact_rows, 0) AS state_rows, national_count - coalesce(total, 0) AS remainder,
       CASE WHEN national_count IS NULL THEN 'state_only' WHEN total IS NULL THEN 'national_only'
            WHEN national_count < total THEN 'exceeds' WHEN national_count = total THEN 'equal'
            ELSE 'withheld' END AS status
FROM national FULL JOIN states USING (report_year, first_name_id, gender)
