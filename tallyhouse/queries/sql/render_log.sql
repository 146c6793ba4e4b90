SELECT log_id, run_id, strftime(log_date, '%Y-%m-%d %H:%M:%S.%f')[1:21] AS log_time,
       log_time || ': ' || log_entry AS log_line
FROM load_log
