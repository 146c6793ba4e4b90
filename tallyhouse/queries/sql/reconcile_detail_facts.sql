WITH births AS (
    SELECT birth_stamp, state_code, first_name_id, gender, 1 AS counted, 0 AS found
    FROM ($stamped_births)
    WHERE report_year BETWEEN 1966 AND 2015
    UNION ALL
    SELECT birth_stamp, state_code, first_name_id, gender, 0, 1 FROM stored_births
), compared AS (
    SELECT year(birth_stamp)::INT AS birth_year, state_code, sum(counted) AS counted, sum(found) AS found
    FROM births
    GROUP BY 1, 2, first_name_id, gender
)
SELECT birth_year, state_code, sum(counted)::BIGINT AS counted_births, sum(found)::BIGINT AS detail_births,
       sum(greatest(counted - found, 0))::BIGINT AS missing_births,
       sum(greatest(found - counted, 0))::BIGINT AS surplus_births, count(*) FILTER (counted <> found) AS differing_keys
FROM compared
GROUP BY 1, 2
