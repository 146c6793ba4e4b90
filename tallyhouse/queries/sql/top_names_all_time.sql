SELECT row_number() OVER (ORDER BY sum(name_count) DESC, first_name_id)::INT AS name_rank, first_name_id, first_name,
       sum(name_count)::BIGINT AS total_name_count, min(report_year) AS first_report_year,
       max(report_year) AS last_report_year
FROM stored_year_facts LEFT JOIN stored_names USING (first_name_id)
WHERE name_count >= 1
GROUP BY first_name_id, first_name
QUALIFY name_rank <= 100
