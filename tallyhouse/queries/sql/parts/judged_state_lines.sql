-- Every line of a listed state's file, with its fields and the reason why it is bad.
SELECT line_id, file_name, line_text, f[1] AS state_code, f[2] AS gender, try_cast(f[3] AS INT) AS birth_year,
       f[4] AS first_name, lower(f[4]) AS name_key, try_cast(f[5] AS INT) AS name_count,
       CASE WHEN len(f) <> 5 THEN 'field_count'
            WHEN list_contains(f, '') THEN 'empty_field'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]+') OR try_cast(f[3] AS INT) IS NULL
              OR NOT regexp_full_match(f[5], '-?[0-9]+') OR try_cast(f[5] AS INT) IS NULL THEN 'bad_number'
            WHEN length(f[1]) > 2 OR length(f[2]) > 1 OR length(f[4]) > 15 THEN 'too_wide' END AS reason
FROM (
    SELECT *, [rtrim(x, ' ') FOR x IN string_split(regexp_replace(line_text, '\r\z', ''), ',')] AS f
    FROM state_file_lines
    WHERE file_name IN (SELECT state_code || '.TXT' FROM state_list)
)
