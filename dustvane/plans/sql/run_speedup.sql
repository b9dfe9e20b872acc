SELECT * FROM speedups
