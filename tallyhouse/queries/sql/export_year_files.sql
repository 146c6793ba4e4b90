SELECT min(rtrim(first_name, ' ')) AS first_name, rtrim(gender, ' ') AS gender,
       try_cast(sum(name_count) AS INT) AS name_count, report_year
FROM stored_year_facts AS f JOIN stored_names AS n USING (first_name_id)
WHERE length(rtrim(n.first_name, ' ')) BETWEEN 1 AND 255 AND length(rtrim(f.gender, ' ')) = 1
  AND NOT regexp_matches(n.first_name || f.gender, '[,\n]') AND report_year BETWEEN 0 AND 9999
GROUP BY report_year, lower(rtrim(n.first_name, ' ')), rtrim(f.gender, ' ')
HAVING try_cast(sum(f.name_count) AS INT) IS NOT NULL
