WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY report_year, gender ORDER BY name_count DESC) AS name_rank
    FROM stored_year_facts
    WHERE name_count >= 1
)
SELECT *, max(name_rank) OVER (history RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) - name_rank AS rank_gain,
       sum(name_count) OVER (history RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) / 5 AS five_year_mean,
       (sum(name_count) OVER history)::BIGINT AS running_total
FROM ranked
WINDOW history AS (PARTITION BY first_name_id, gender ORDER BY report_year)
