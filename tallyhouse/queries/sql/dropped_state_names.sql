SELECT lower(rtrim(first_name, ' ')) AS name_key, count(*) AS row_count, count(DISTINCT state_code) AS state_count,
       min(birth_year) AS first_year, max(birth_year) AS last_year, coalesce(sum(name_count), 0)::BIGINT AS total_count
FROM state_counts AS s
WHERE first_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM national_counts AS n WHERE lower(rtrim(n.first_name, ' ')) = lower(rtrim(s.first_name, ' '))
)
GROUP BY 1
