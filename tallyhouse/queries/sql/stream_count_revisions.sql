SELECT state_code, birth_year, name_key, gender, revision_id, issued_at, change_kind = 'withdraw' AS is_withdrawn,
       if(change_kind = 'set', name_count, NULL) AS name_count, count(*) OVER same_key AS revisions
FROM ($usable_revisions)
WINDOW same_key AS (PARTITION BY state_code, birth_year, name_key, gender)
QUALIFY row_number() OVER (same_key ORDER BY issued_at DESC, revision_id DESC) = 1
