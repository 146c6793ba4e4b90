WITH counts AS (
    SELECT report_year, gender, name_count::BIGINT AS n, length(rtrim(first_name, ' ')) AS len, name_key[-1] AS ending
    FROM stored_year_facts JOIN ($keyed_names) USING (first_name_id)
    WHERE name_count >= 1 AND name_key <> ''
), favorites AS (
    SELECT report_year, gender, ending AS top_ending, sum(n)::BIGINT AS top_ending_births
    FROM counts
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY report_year, gender ORDER BY sum(n) DESC, ending) = 1
)
SELECT report_year, gender, sum(n)::BIGINT AS births, sum(n * len) / sum(n) AS mean_length,
       max(len)::INT AS max_length, top_ending, top_ending_births
FROM counts JOIN favorites USING (report_year, gender)
GROUP BY report_year, gender, top_ending, top_ending_births
