WITH id_map AS (SELECT first_name_id, name_key, dense_rank() OVER (ORDER BY name_key) AS new_id FROM ($keyed_names))
SELECT report_year, state_code, new_id AS first_name_id, gender, name_key, sum(name_count)::BIGINT AS name_count
FROM stored_state_facts JOIN id_map USING (first_name_id)
GROUP BY 1, 2, 3, 4, 5
