WITH winners AS (
    SELECT birth_year AS report_year, state_code, first_name_id, gender, name_count, revision_id, change_kind
    FROM ($usable_revisions) JOIN ($name_ids) USING (name_key)
    QUALIFY row_number() OVER (
        PARTITION BY birth_year, state_code, first_name_id, gender ORDER BY issued_at DESC, revision_id DESC
    ) = 1
)
SELECT * EXCLUDE (change_kind) FROM winners WHERE change_kind = 'set'
UNION ALL
SELECT *, NULL FROM stored_state_facts ANTI JOIN winners USING (report_year, state_code, first_name_id, gender)
