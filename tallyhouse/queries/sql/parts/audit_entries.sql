-- The columns of load_audit that do not depend on the clock.
SELECT file_name, place AS log_id, '(ver 1_300) ' || file_name AS log_entry,
       if(place <= 138,
          (SELECT count(*) FROM year_file_lines AS l WHERE l.file_name = f.file_name),
          (SELECT count(*) FROM state_file_lines AS l WHERE l.file_name = f.file_name)) AS line_count
FROM ($expected_files) AS f
