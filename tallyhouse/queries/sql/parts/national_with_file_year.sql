-- The national staging rows with the year in their file's name.
SELECT *, CASE WHEN regexp_full_match(source_file, 'yob[0-9]{4}\.txt') THEN source_file[4:7]::INT END AS file_year
FROM national_counts
