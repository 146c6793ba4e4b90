-- The usable national staging rows, one per key.
SELECT report_year, lower(rtrim(first_name, ' ')) AS name_key, gender,
       min(rtrim(first_name, ' ')) AS first_name, max(name_count) AS name_count
FROM national_counts
WHERE report_year IS NOT NULL AND name_count IS NOT NULL
  AND length(rtrim(first_name, ' ')) <= 255 AND length(rtrim(gender, ' ')) <= 1
GROUP BY 1, 2, 3
