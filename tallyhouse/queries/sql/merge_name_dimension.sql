WITH stored AS ($keyed_names), incoming AS (
    SELECT lower(rtrim(first_name, ' ')) AS name_key, min(rtrim(first_name, ' ')) AS first_name
    FROM national_counts
    WHERE length(rtrim(first_name, ' ')) <= 255
    GROUP BY 1
)
SELECT first_name, first_name_id, first_name_id AS stored_id,
       if(name_key IN (SELECT name_key FROM incoming), 'matched', 'absent') AS status
FROM stored
UNION ALL
SELECT first_name, (SELECT coalesce(max(first_name_id), 0) FROM stored) + row_number() OVER (ORDER BY name_key),
       NULL, 'new'
FROM incoming ANTI JOIN stored USING (name_key)
