WITH numbered AS (
    SELECT *, unnest(generate_series(1, least(name_count, 10000000))) AS n
    FROM ($state_file_counts)
    WHERE birth_year BETWEEN 1966 AND 2015 AND name_key IN (SELECT name_key FROM ($national_file_counts))
), births AS (
    SELECT *, make_timestamp(birth_year, 1, 1, 0, 0, 0) + to_minutes(n * 51 // 10) AS birth_stamp FROM numbered
)
SELECT least(year(birth_stamp) - 1964, 56)::INT AS partition_id, state_code, gender, count(*) AS births,
       count(DISTINCT name_key) AS distinct_names, max(birth_stamp) AS last_stamp
FROM births
GROUP BY 1, 2, 3
