SELECT summaries.*, speedup FROM summaries JOIN speedups USING (comparison_id)
