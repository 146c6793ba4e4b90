-- The usable state staging rows, one per key.
SELECT birth_year AS report_year, state_code, lower(rtrim(first_name, ' ')) AS name_key, gender,
       max(name_count) AS name_count
FROM state_counts
WHERE birth_year IS NOT NULL AND name_count IS NOT NULL AND length(rtrim(first_name, ' ')) <= 15
  AND length(rtrim(state_code, ' ')) <= 2 AND length(rtrim(gender, ' ')) <= 1
GROUP BY 1, 2, 3, 4
