WITH RECURSIVE keys AS (
    SELECT name_key, coalesce(sum(name_count) FILTER (name_count >= 1), 0) AS births
    FROM ($keyed_names) LEFT JOIN stored_year_facts USING (first_name_id)
    GROUP BY name_key
), deletions AS (
    SELECT name_key, i, name_key[:i - 1] || name_key[i + 1:] AS rest
    FROM (SELECT name_key, unnest(generate_series(1, length(name_key))) AS i FROM keys)
), links(a, b) AS (
    SELECT x.name_key, y.name_key FROM deletions AS x JOIN deletions AS y USING (i, rest)
    UNION SELECT d.name_key, k.name_key FROM deletions AS d JOIN keys AS k ON d.rest = k.name_key
    UNION SELECT k.name_key, d.name_key FROM deletions AS d JOIN keys AS k ON d.rest = k.name_key
), reach(name_key, other) AS (
    SELECT name_key, name_key FROM keys
    UNION SELECT b, other FROM reach JOIN links ON a = name_key WHERE other < b
)
SELECT name_key, family_key, count(*) OVER family AS family_size, (sum(births) OVER family)::BIGINT AS family_births
FROM (SELECT name_key, min(other) AS family_key FROM reach GROUP BY name_key) JOIN keys USING (name_key)
WINDOW family AS (PARTITION BY family_key)
