WITH spellings AS (
    SELECT first_name, lower(rtrim(first_name, ' ')) AS name_key,
           count(*) FILTER (is_national) AS national_rows, count(*) FILTER (NOT is_national) AS state_rows
    FROM (
        SELECT first_name, true AS is_national FROM national_counts
        UNION ALL SELECT first_name, false FROM state_counts
    )
    WHERE first_name IS NOT NULL
    GROUP BY first_name
)
SELECT *, first_name = min(first_name) OVER (PARTITION BY name_key) AS is_smallest
FROM spellings
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
