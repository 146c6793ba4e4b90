SELECT birth_id, birth_stamp, row_number() OVER (ORDER BY birth_stamp NULLS LAST, birth_id) AS new_birth_id
FROM stored_births
