WITH facts AS (
    SELECT * FROM stored_year_facts WHERE name_count >= 1 AND gender IN ('F', 'M')
), shares AS (
    SELECT first_name_id, report_year, coalesce(sum(name_count) FILTER (gender = 'F'), 0) / sum(name_count) AS share
    FROM facts
    GROUP BY first_name_id, ROLLUP (report_year)
), medians AS (
    SELECT first_name_id, gender, min(report_year) AS median_year
    FROM (
        SELECT first_name_id, gender, report_year
        FROM facts
        GROUP BY first_name_id, report_year, ROLLUP (gender)
        QUALIFY 2 * sum(sum(name_count)) OVER (PARTITION BY first_name_id, gender ORDER BY report_year)
                >= sum(sum(name_count)) OVER (PARTITION BY first_name_id, gender)
    )
    GROUP BY 1, 2
)
SELECT birth_id, coalesce(own_year.share, any_year.share) AS female_share,
       CASE WHEN female_share > 0.5 THEN 'F' WHEN female_share < 0.5 THEN 'M' END AS likely_gender,
       coalesce(own_gender.median_year, any_gender.median_year) AS likely_year
FROM stored_births AS b
LEFT JOIN shares AS own_year ON own_year.first_name_id = b.first_name_id AND own_year.report_year = year(b.birth_stamp)
LEFT JOIN shares AS any_year ON any_year.first_name_id = b.first_name_id AND any_year.report_year IS NULL
LEFT JOIN medians AS own_gender ON own_gender.first_name_id = b.first_name_id AND own_gender.gender = b.gender
LEFT JOIN medians AS any_gender ON any_gender.first_name_id = b.first_name_id AND any_gender.gender IS NULL
