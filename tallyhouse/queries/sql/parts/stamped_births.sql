-- One row per birth of the stored state fact, in all its years.
SELECT *, make_timestamp(report_year, 1, 1, 0, 0, 0) + to_minutes(n * 51 // 10) AS birth_stamp
FROM (SELECT *, unnest(generate_series(1, least(name_count, 10000000))) AS n FROM stored_state_facts)
