WITH totals AS (
    SELECT state_code, first_name_id, sum(name_count) AS births,
           sum(sum(name_count)) OVER (PARTITION BY first_name_id) AS of_name,
           sum(sum(name_count)) OVER (PARTITION BY state_code) AS of_state, sum(sum(name_count)) OVER () AS of_all
    FROM stored_state_facts
    WHERE name_count >= 1
    GROUP BY 1, 2
)
SELECT state_code,
       row_number() OVER (
           PARTITION BY state_code
           ORDER BY births * 1000000000000000000000000 // of_name DESC, births DESC, first_name_id
       )::INT AS name_rank,
       first_name_id, first_name, births::BIGINT AS births, births / of_state / (of_name / of_all) AS lift
FROM totals LEFT JOIN stored_names USING (first_name_id)
WHERE births >= 50
QUALIFY name_rank <= 5
