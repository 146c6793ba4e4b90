WITH cells AS (
    SELECT first_name_id, report_year, state_code, sum(name_count) AS births
    FROM stored_state_facts
    WHERE name_count >= 1
    GROUP BY 1, 2, 3
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY first_name_id, report_year) AS states,
           row_number() OVER (PARTITION BY first_name_id, state_code ORDER BY report_year) = 1 AS arrives
    FROM cells
)
SELECT first_name_id, min(report_year) AS first_year,
       first(state_code ORDER BY report_year, births DESC, state_code) AS origin_state,
       count(DISTINCT state_code)::INT AS states_reached,
       (list(report_year ORDER BY report_year) FILTER (arrives))[5] AS year_five_states,
       first(report_year ORDER BY states DESC, report_year) AS widest_year, max(states)::INT AS widest_states
FROM marked
GROUP BY first_name_id
