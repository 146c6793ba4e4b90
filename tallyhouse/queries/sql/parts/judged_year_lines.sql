-- Every line of a national file of any year, with its fields and the reason why it is bad.
SELECT line_id, file_name, line_text, try_cast(file_name[4:7] AS INT) AS report_year,
       f[1] AS first_name, lower(f[1]) AS name_key, f[2] AS gender, try_cast(f[3] AS INT) AS name_count,
       CASE WHEN len(f) <> 3 THEN 'field_count'
            WHEN list_contains(f, '') THEN 'empty_field'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]+') OR try_cast(f[3] AS INT) IS NULL THEN 'bad_number'
            WHEN length(f[1]) > 255 OR length(f[2]) > 1 THEN 'too_wide' END AS reason
FROM (
    SELECT *, [rtrim(x, ' ') FOR x IN string_split(regexp_replace(line_text, '\r\z', ''), ',')] AS f
    FROM year_file_lines
    WHERE regexp_full_match(file_name, 'yob[0-9]{4}\.txt')
)
