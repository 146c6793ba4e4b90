WITH events AS (
    SELECT birth_year AS report_year, state_code, first_name_id, gender,
           CASE change_kind WHEN 'set' THEN name_count END AS name_count, issued_at AS valid_from, revision_id
    FROM ($usable_revisions) JOIN ($name_ids) USING (name_key)
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY birth_year, state_code, first_name_id, gender, issued_at)
    UNION ALL BY NAME
    SELECT * FROM stored_state_facts
), changes AS (
    SELECT * FROM events
    WINDOW in_time AS (PARTITION BY report_year, state_code, first_name_id, gender ORDER BY valid_from NULLS FIRST)
    QUALIFY name_count IS DISTINCT FROM lag(name_count) OVER in_time
)
SELECT report_year, state_code, first_name_id, gender, (count(name_count) OVER in_time)::INT AS version_no, name_count,
       valid_from, lead(valid_from) OVER in_time AS valid_to, revision_id
FROM changes
WINDOW in_time AS (PARTITION BY report_year, state_code, first_name_id, gender ORDER BY valid_from NULLS FIRST)
QUALIFY name_count IS NOT NULL
