WITH totals AS (
    SELECT (floor(report_year / 10) * 10)::INT AS decade, state_code, first_name_id, sum(name_count)::DOUBLE AS total
    FROM stored_state_facts
    WHERE name_count >= 1
    GROUP BY 1, 2, 3
), profiles AS (
    SELECT *, total / sqrt(sum(total * total) OVER (PARTITION BY decade, state_code)) AS weight FROM totals
)
SELECT decade, a.state_code AS state_a, b.state_code AS state_b, count(*) AS shared_names,
       least(sum(a.weight * b.weight), 1) AS similarity
FROM profiles AS a JOIN profiles AS b USING (decade, first_name_id)
WHERE a.state_code < b.state_code
GROUP BY 1, 2, 3
