"""Reference DuckDB SQL over the `documents` view for the exact parts of the quality and key phrase queries."""

QUALITY_COUNTS_SQL = r"""
WITH cut AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT member) AS members
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS member FROM repeated) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(members, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM cut LEFT JOIN covered USING (doc_id)
"""

KEY_PHRASES_SQL = r"""
WITH cut AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM cut
), places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word, 1) OVER along] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word, 1) OVER along, lead(word, 2) OVER along] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word, 1) OVER along, lead(word, 2) OVER along] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
       len(words) AS n_words,
       count(label) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM cut LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""
