SELECT birth_id, first_name_id, row_number() OVER bearers AS bearer_no,
       (epoch_us(birth_stamp) - epoch_us(lag(birth_stamp) OVER bearers)) // 1000000 AS seconds_since_previous
FROM stored_births
WHERE birth_stamp IS NOT NULL
WINDOW bearers AS (PARTITION BY first_name_id ORDER BY birth_stamp, birth_id)
