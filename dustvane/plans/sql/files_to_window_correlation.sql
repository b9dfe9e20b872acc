SELECT * EXCLUDE (scope), 'single_node' AS execution_mode FROM correlated WHERE scope = 'files'
