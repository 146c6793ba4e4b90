WITH totals AS (
    SELECT state_code, (floor(report_year / 10) * 10)::INT AS decade, gender, first_name_id,
           sum(name_count)::BIGINT AS births
    FROM stored_state_facts
    WHERE name_count >= 1
    GROUP BY 1, 2, 3, 4
)
SELECT state_code, decade, gender,
       row_number() OVER (PARTITION BY state_code, decade, gender ORDER BY births DESC, first_name_id)::INT
           AS name_rank,
       state_name, first_name_id, first_name, births
FROM totals JOIN state_list USING (state_code) LEFT JOIN stored_names USING (first_name_id)
QUALIFY name_rank <= 5
