-- The smallest stored id of each name.
SELECT name_key, min(first_name_id) AS first_name_id FROM ($keyed_names) GROUP BY name_key
