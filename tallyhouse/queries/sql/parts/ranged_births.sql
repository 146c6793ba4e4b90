-- The stored births that have a stamp, with their range under the yearly boundaries of 1966 to 2020.
SELECT *, least(greatest(year(birth_stamp) - 1964, 1), 56)::INT AS partition_id
FROM stored_births
WHERE birth_stamp IS NOT NULL
