WITH timed AS (
    SELECT log_entry, if(starts_with(log_entry, '(ver '), instr(log_entry, ') '), 0) AS version_end,
           (epoch_us(lead(log_date) OVER (PARTITION BY run_id ORDER BY log_id)) - epoch_us(log_date)) // 1000000 AS took
    FROM load_log
)
SELECT if(version_end > 0, log_entry[6:version_end - 1], '') AS version,
       split_part(if(version_end > 0, log_entry[version_end + 2:], log_entry), ':', 1) AS step,
       count(*) AS entries, sum(took)::BIGINT AS total_seconds, max(took) AS max_seconds,
       list(took ORDER BY took)[(count(*) + 1) // 2] AS median_seconds
FROM timed
WHERE took >= 0 AND log_entry IS NOT NULL
GROUP BY 1, 2
