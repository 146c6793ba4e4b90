-- The row that sample_warehouse returns for each name, should it be drawn.
SELECT n.*, count(name_count) AS national_rows,
       (SELECT count(*) FROM stored_state_facts AS s WHERE s.first_name_id = n.first_name_id) AS state_rows,
       coalesce(sum(name_count), 0)::BIGINT AS national_total
FROM stored_names AS n LEFT JOIN stored_year_facts USING (first_name_id)
GROUP BY 1, 2
