WITH given AS (SELECT 'weather' AS feed, * FROM weather_lines UNION ALL SELECT 'pm', * FROM pm_lines),
malformed AS (
    SELECT
        *,
        regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'gs') AS bare,
        json_valid(text) AND NOT regexp_matches(bare, ',\s*[\]}]') AS is_value
    FROM file_lines JOIN given USING (feed, file_name, line_no) ANTI JOIN object_texts USING (text)
    WHERE text <> ''
)
SELECT
    feed, file_name, line_no, line_text,
    if(is_value, 'not_object', 'invalid_json') AS reason,
    CASE
        WHEN is_value THEN 'expected an object, found a JSON ' || CASE left(text, 1)
            WHEN '[' THEN 'array' WHEN '"' THEN 'string' WHEN 'n' THEN 'null'
            WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
        END
        WHEN NOT regexp_matches(bare, '^[{\[]') THEN 'the line does not start with an object'
        WHEN contains(bare, '"') THEN 'a string is not closed'
        WHEN contains(bare, '''') THEN 'strings need double quotes'
        WHEN len(regexp_extract_all(bare, '[{\[]')) > len(regexp_extract_all(bare, '[}\]]'))
            THEN 'the line ends before its brackets are closed'
        WHEN regexp_matches(bare, '[}\]]\s*([^\s,}\]]|,$)') THEN 'text follows a closing bracket'
        ELSE 'a name, value or separator is missing or misspelled'
    END AS error
FROM malformed
