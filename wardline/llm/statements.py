"""Reference implementations of selected queries in DuckDB SQL. Used as test oracles and not designed to scale."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]
    ) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

LICENSE_FAMILIES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), following AS (
    SELECT doc_id, place - 1 AS start,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), phrases(label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), places AS (
    SELECT doc_id, start, label FROM following JOIN phrases ON next_words[:len(phrase)] = phrase
)
SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

SPELLING_VARIANTS = r"""
WITH RECURSIVE vocabulary AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents)
    WHERE length(run) >= 5
    GROUP BY word HAVING n >= 3
), shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM vocabulary)
), edits(word, other) AS (
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
), near AS (
    SELECT edits.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
    FROM edits JOIN vocabulary ON other = vocabulary.word
    GROUP BY edits.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best, NULL) AS form, if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM vocabulary LEFT JOIN near USING (word)
), roots(word, root) AS (
    SELECT word, word FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
