-- Each usable revision once.
SELECT DISTINCT *, lower(rtrim(first_name, ' ')) AS name_key
FROM count_revisions
WHERE (change_kind = 'withdraw' OR change_kind = 'set' AND name_count IS NOT NULL)
  AND issued_at IS NOT NULL AND state_code IS NOT NULL AND gender IS NOT NULL
  AND birth_year IS NOT NULL AND first_name IS NOT NULL
