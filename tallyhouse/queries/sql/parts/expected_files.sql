-- The files of a complete delivery, numbered in loading order.
SELECT 'yob' || y || '.txt' AS file_name, y - 1879 AS place FROM generate_series(1880, 2017) AS years(y)
UNION ALL
SELECT state_code || '.TXT', 138 + row_number() OVER (ORDER BY state_code) FROM state_list
