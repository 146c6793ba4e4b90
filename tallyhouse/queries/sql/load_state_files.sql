SELECT * FROM ($state_file_counts)
