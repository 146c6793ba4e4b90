WITH RECURSIVE cells AS (
    SELECT * FROM (
        SELECT report_year, state_code, first_name_id, sum(name_count)::BIGINT AS published_count
        FROM stored_state_facts WHERE name_count >= 1 GROUP BY 1, 2, 3
    ) JOIN (
        SELECT report_year, first_name_id, sum(name_count)::DOUBLE AS name_target
        FROM stored_year_facts WHERE name_count >= 1 GROUP BY 1, 2
    ) USING (report_year, first_name_id)
), year_targets AS (
    SELECT report_year, sum(name_target) AS year_target
    FROM (SELECT DISTINCT report_year, first_name_id, name_target FROM cells)
    GROUP BY report_year
), fit AS (
    SELECT report_year, state_code, first_name_id, published_count, name_target,
           year_target * sum(published_count) OVER (PARTITION BY report_year, state_code)
               / sum(published_count) OVER (PARTITION BY report_year) AS state_target,
           published_count::DOUBLE AS fitted_count, 0 AS step
    FROM cells JOIN year_targets USING (report_year)
    UNION ALL
    SELECT report_year, state_code, first_name_id, published_count, name_target, state_target,
           fitted_count * if(step % 2 = 0,
                             state_target / sum(fitted_count) OVER (PARTITION BY report_year, state_code),
                             name_target / sum(fitted_count) OVER (PARTITION BY report_year, first_name_id)),
           step + 1
    FROM fit
    WHERE step < 20
)
SELECT report_year, state_code, first_name_id, published_count, fitted_count FROM fit WHERE step = 20
