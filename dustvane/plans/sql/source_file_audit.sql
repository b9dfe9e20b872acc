SELECT
    feed, file_name,
    count(*) AS total_lines,
    count(*) FILTER (l.text = '') AS blank_lines,
    count(o.text) AS object_lines,
    total_lines - blank_lines - object_lines AS bad_lines,
    min(line_no) FILTER (l.text <> '' AND o.text IS NULL) AS first_bad_line,
    object_lines - count(DISTINCT o.text) AS repeated_lines
FROM file_lines l LEFT JOIN object_texts o ON l.text = o.text
GROUP BY feed, file_name
