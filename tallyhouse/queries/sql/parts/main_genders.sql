-- The columns of predict_name_gender that are not learned.
SELECT name_key, if(sum(signed) > 0, 'F', 'M') AS main_gender, min(report_year) < 1970 AS is_training
FROM (SELECT *, if(gender = 'F', name_count, -name_count) AS signed FROM stored_year_facts WHERE name_count >= 1)
JOIN ($keyed_names) USING (first_name_id)
WHERE gender IN ('F', 'M')
GROUP BY name_key
HAVING sum(signed) <> 0
