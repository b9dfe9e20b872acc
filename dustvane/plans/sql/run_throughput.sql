SELECT comparison_id, execution_name, output_records, elapsed_seconds, throughput_records_per_second
FROM summaries
