WITH names AS (
    SELECT name_key, min(first_name) AS first_name, min(report_year) AS first_report_year,
           max(report_year) AS last_report_year, sum(name_count)::BIGINT AS total_name_count, count(*) AS national_rows
    FROM ($national_file_counts)
    GROUP BY name_key
), in_states AS (
    SELECT name_key, count(*) AS state_rows, sum(name_count) AS state_total FROM ($state_file_counts) GROUP BY name_key
)
SELECT first_name, row_number() OVER (ORDER BY name_key) AS first_name_id, length(first_name)::INT AS name_length,
       first_report_year, last_report_year, total_name_count, national_rows,
       coalesce(state_rows, 0) AS state_rows, coalesce(state_total, 0)::BIGINT AS state_total
FROM names LEFT JOIN in_states USING (name_key)
