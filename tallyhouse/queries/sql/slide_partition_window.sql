SELECT if(year(birth_stamp) < 1976, 'archive', 'live') AS place,
       if(year(birth_stamp) < 1976, partition_id, least(year(birth_stamp) - 1974, 56))::INT AS partition_id,
       count(*) AS row_count, min(birth_stamp) AS first_stamp, max(birth_stamp) AS last_stamp,
       min(birth_id) AS first_birth_id, max(birth_id) AS last_birth_id
FROM ($ranged_births)
GROUP BY 1, 2
