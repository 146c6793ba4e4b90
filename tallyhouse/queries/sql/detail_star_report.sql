WITH births AS (
    SELECT *, year(birth_stamp)::INT AS birth_year, month(birth_stamp)::INT AS birth_month,
           count(*) OVER (PARTITION BY state_code, date_trunc('month', birth_stamp), first_name_id) AS bearers
    FROM stored_births
    WHERE birth_stamp IS NOT NULL
), months AS (
    SELECT state_code, birth_year, birth_month, state_name, count(*) AS births,
           count(*) FILTER (gender = 'F') AS female_births, count(DISTINCT first_name_id) AS distinct_names,
           first(first_name_id ORDER BY bearers DESC, first_name_id) AS top_name_id
    FROM births LEFT JOIN state_list USING (state_code)
    GROUP BY 1, 2, 3, 4
)
SELECT months.*, first_name AS top_name FROM months LEFT JOIN stored_names ON first_name_id = top_name_id
