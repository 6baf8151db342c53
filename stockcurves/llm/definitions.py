"""DuckDB reference definitions of corpus queries expressible in SQL, used in parity tests."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER in_text, lead(word, 2) OVER in_text] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeat_words
    FROM (
        SELECT doc_id, unnest(range(place, place + 3)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    )
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, body, words, lines,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *,
        [
            n_words < 50,
            100 * n_repeat_words > 50 * n_words,
            10 * n_symbols > n_words,
            10 * n_dup_lines > 3 * len(lines),
            5 * len([1 FOR word IN words IF NOT regexp_matches(word, '\pL')]) > n_words,
            2 * len([1 FOR word IN words IF word = upper(word) AND word != lower(word)]) > n_words,
            100 * len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x7F\x{FFFD}]')) > word_chars,
            word_chars < 3 * n_words,
            word_chars > 10 * n_words,
            5 * len(regexp_extract_all(body, '[0-9]')) > word_chars,
            10 * len(regexp_extract_all(body, '!')) > n_words,
            10 * len(regexp_extract_all(body, '(?m)^\s*(- |\* |•)')) > 9 * len(lines),
            10 * len(regexp_extract_all(body, '(?m)(\.\.\.|…)\s*$')) > 3 * len(lines),
            len([1 FOR word IN words IF length(word) > 200]) > 0,
            n_words > 100000
        ] AS outcomes,
        [number FOR number IN range(15) IF outcomes[number + 1]] AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_has_any(failed, [0, 1]) AS base_failed,
    NOT list_has_any(failed, [0, 1, 2, 4, 5, 6]) AND len(failed) <= 1 AS kept,
    'standard-1' AS policy,
    coalesce(list_sum([1 << number FOR number IN failed]), 0)::BIGINT AS failures
FROM judged
"""
