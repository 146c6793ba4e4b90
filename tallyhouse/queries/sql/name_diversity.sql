WITH totals AS (
    SELECT state_code, report_year, first_name_id, sum(name_count) AS total
    FROM stored_state_facts
    WHERE name_count >= 1
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(total) OVER largest_first AS so_far,
           sum(total) OVER (PARTITION BY state_code, report_year) AS all_births
    FROM totals
    WINDOW largest_first AS (PARTITION BY state_code, report_year ORDER BY total DESC, first_name_id)
)
SELECT state_code, report_year, sum(total)::BIGINT AS births, count(*) AS distinct_names,
       exp(-sum(total / all_births * ln(total / all_births))) AS effective_names,
       sum(total) FILTER (place <= 10) / sum(total) AS top10_share,
       min(place) FILTER (2 * so_far >= all_births) AS names_for_half
FROM ranked
GROUP BY 1, 2
