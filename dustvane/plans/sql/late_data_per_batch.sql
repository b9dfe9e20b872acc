SELECT * EXCLUDE (scope), min(batch_id) OVER (PARTITION BY window_start) AS first_batch_id
FROM aligned
WHERE scope = 'batches'
QUALIFY batch_id > first_batch_id
