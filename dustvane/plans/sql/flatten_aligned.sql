SELECT * EXCLUDE (scope, batch_id) FROM aligned WHERE scope = 'whole log'
