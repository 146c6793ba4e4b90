WITH numbers AS (
    SELECT num::INT AS num
    FROM generate_series(1, 10000000) AS series(num)
    WHERE num <= (SELECT count(*)::HUGEINT * count(*) FROM stored_year_facts)
)
SELECT (num - 1) // 10000 AS block_no, count(*) AS row_count, count(DISTINCT num) AS distinct_count,
       min(num) AS first_num, max(num) AS last_num, sum(num)::BIGINT AS num_total
FROM numbers
GROUP BY 1
