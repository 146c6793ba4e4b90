-- What the rows of estimate_withheld_counts must add up to for each national count, and how much of it states hold.
WITH published AS (SELECT * FROM stored_state_facts WHERE name_count >= 1), gaps AS (
    SELECT report_year, first_name_id, gender, n.name_count - coalesce(sum(p.name_count), 0)::BIGINT AS remainder,
           CASE WHEN report_year IN (SELECT report_year FROM published)
                THEN (SELECT count(*) FROM state_list) - count(state_name) ELSE 0 END AS silent
    FROM stored_year_facts AS n
    LEFT JOIN published AS p USING (report_year, first_name_id, gender)
    LEFT JOIN state_list USING (state_code)
    GROUP BY 1, 2, 3, n.name_count
)
SELECT *, remainder::DOUBLE AS total, least(remainder, 4 * silent)::DOUBLE AS placed FROM gaps WHERE remainder > 0
