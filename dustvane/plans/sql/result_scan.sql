SELECT *
FROM records
WHERE output_root IN (SELECT unnest([single_root, distributed_root]) FROM run_comparisons)
