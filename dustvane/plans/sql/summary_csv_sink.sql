-- A CSV file can't tell empty text from a missing value.
SELECT * REPLACE (
    nullif(execution_modes_found, '') AS execution_modes_found,
    nullif(first_window, '') AS first_window,
    nullif(last_window, '') AS last_window
)
FROM summaries
