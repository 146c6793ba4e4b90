SELECT run_id, count(*) AS entries, first(log_date ORDER BY log_id) AS started_at,
       last(log_date ORDER BY log_id) AS ended_at,
       coalesce(bool_or(ends_with(log_entry, 'run closed')), false) AS is_finished,
       last(log_entry ORDER BY log_id) FILTER (log_entry IS NOT NULL) AS last_entry
FROM load_log
GROUP BY run_id
