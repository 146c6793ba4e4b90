WITH totals AS (
    SELECT report_year, first_name_id, gender, first_name, name_count,
           coalesce(sum(name_count) OVER (history RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING), 0)::BIGINT
               AS total_before,
           coalesce(sum(name_count) OVER (history RANGE BETWEEN 1 FOLLOWING AND 5 FOLLOWING), 0)::BIGINT
               AS total_after
    FROM stored_year_facts LEFT JOIN stored_names USING (first_name_id)
    WHERE name_count >= 1
    WINDOW history AS (PARTITION BY first_name_id, gender ORDER BY report_year)
)
SELECT * FROM totals WHERE name_count >= 20 AND 5 * name_count::BIGINT >= 3 * total_before AND report_year >= 1885
