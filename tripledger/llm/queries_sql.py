"""DuckDB reference SQL for the expected results of the corpus queries, where they can be expressed in SQL."""

COMMON_LICENSE_PHRASES = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
    ahead AS (
        SELECT doc_id, place, string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS coming
        FROM places),
    phrases(phrase, label) AS (
        VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
               ('mit license', 'mit')),
    found AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(coming, phrase || ' '))
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM texts LEFT JOIN found USING (doc_id)
    GROUP BY doc_id"""
