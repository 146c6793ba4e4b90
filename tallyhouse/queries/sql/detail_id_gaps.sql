SELECT previous + 1 AS gap_start, birth_id - 1 AS gap_end, birth_id - previous - 1 AS missing_ids
FROM (SELECT birth_id, lag(birth_id) OVER (ORDER BY birth_id) AS previous FROM stored_births)
WHERE birth_id > previous + 1
