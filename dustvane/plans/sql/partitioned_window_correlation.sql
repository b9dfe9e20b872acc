SELECT * REPLACE ('distributed_4_workers' AS execution_mode), 4 AS spark_partitions FROM main_output
