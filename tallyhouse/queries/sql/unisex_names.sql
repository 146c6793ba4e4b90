WITH years AS (
    SELECT first_name_id, report_year,
           sum(if(gender = 'F', name_count, 0)) AS f, sum(if(gender = 'M', name_count, 0)) AS m
    FROM stored_year_facts
    WHERE name_count >= 1
    GROUP BY 1, 2
), changes AS (
    SELECT first_name_id, report_year, report_year AS change_year
    FROM years
    WHERE f <> m
    QUALIFY (f > m) <> lag(f > m) OVER (PARTITION BY first_name_id ORDER BY report_year)
)
SELECT first_name_id, first_name, sum(f)::BIGINT AS female_total, sum(m)::BIGINT AS male_total,
       sum(f) / sum(f + m) AS female_share, count(change_year)::INT AS majority_changes,
       max(change_year) AS last_change_year
FROM years LEFT JOIN changes USING (first_name_id, report_year) LEFT JOIN stored_names USING (first_name_id)
GROUP BY 1, 2
HAVING sum(f) > 0 AND sum(m) > 0
