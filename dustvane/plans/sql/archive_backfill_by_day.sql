SELECT DATE '1970-01-01' + batch_id::INTEGER AS reading_date, * EXCLUDE (scope, batch_id)
FROM correlated
WHERE scope = 'days'
