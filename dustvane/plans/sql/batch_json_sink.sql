SELECT * FROM main_output
