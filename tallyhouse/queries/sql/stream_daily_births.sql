SELECT birth_stamp::DATE AS birth_date, gender, count(*) AS births, min(birth_stamp) AS first_stamp,
       max(birth_stamp) AS last_stamp
FROM stored_births
WHERE birth_stamp IS NOT NULL
GROUP BY 1, 2
