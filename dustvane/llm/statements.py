"""Brute-force DuckDB reference queries for quality filtering and near-duplicate clustering."""

QUALITY_VERDICTS = r"""
WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS times
    FROM (
        SELECT
            doc_id,
            unnest(range(1, len(words) - 6)) AS start,
            unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS phrase
        FROM parts
    )
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS repeated
    FROM windows, range(8) AS steps(step)
    WHERE times > 1
    GROUP BY doc_id
),
counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) AS n_echoes,
        len(regexp_extract_all(content, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(content, '[0-9]')) AS n_digits
    FROM parts LEFT JOIN repeats USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT (
        base_failed
        OR 100 * n_dup_lines > 50 * n_lines
        OR 100 * n_echoes > 30 * n_words
        OR 100 * n_symbols > 4 * word_chars
        OR 100 * greatest(n_capitals, n_digits) > 50 * word_chars
        OR word_chars > 25 * n_words
    ) AS kept
FROM counts
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
