SELECT * FROM ($national_file_counts)
