"""DuckDB reference queries for the corpus jobs."""

from pigeonhole.plans.inputs_sql import (
    FILES,
    FILINGS,
    HASHED,
    LABELLED_TEXTS,
    LEXICON,
    TOKENS,
)

IMPORTED_TEXTS = (
    f"WITH {FILES} SELECT path, split, category, doc_id, text FROM imported"
)

UNPACKED_TEXTS = f"""
WITH {FILES}
SELECT path, split, category, doc_id, octet_length(content) AS n_bytes, text
FROM imported
WHERE octet_length(content) > 0 AND regexp_full_match(category, '[A-Za-z0-9][A-Za-z0-9 .~-]{{0,99}}')"""

MULTILABEL_ARTICLES = f"""
WITH {FILES}
SELECT split, doc_id, string_agg(DISTINCT category, ',' ORDER BY category) AS categories,
    count(DISTINCT category)::INTEGER AS n_categories, arg_max(text, path) AS text
FROM imported GROUP BY split, doc_id"""

CLEAN_TEXTS = rf"""
WITH {FILES}, {LEXICON},
cut AS (
    SELECT *, (SELECT stop_words FROM lexicon) AS stop_words, regexp_split_to_array(
        translate(lower(text), (SELECT marks FROM lexicon), (SELECT repeat(' ', length(marks)) FROM lexicon)),
        '[\x09-\x0D ]+') AS pieces
    FROM imported
)
SELECT path, split, category, doc_id, coalesce(array_to_string(
    list_filter(pieces, lambda piece: piece != '' AND NOT list_contains(stop_words, piece)), ' '), '') AS clean_text
FROM cut"""

LISTED_FILES = f"WITH {FILES} SELECT path, split, category, doc_id FROM listed"

REJECTED_FILES = f"WITH {FILES} SELECT path, reason FROM files WHERE reason IS NOT NULL"

CATEGORY_SIZES = f"""
WITH {LABELLED_TEXTS},
used AS (
    SELECT *, count(DISTINCT split) OVER (PARTITION BY category, doc_id) = 2 AS in_both
    FROM texts WHERE split IN ('training', 'test')
)
SELECT category, count(*) FILTER (split = 'training') AS n_training, count(*) FILTER (split = 'test') AS n_test,
    count(*) AS n_rows, count(*) / (SELECT count(*) FROM used) AS share,
    count(DISTINCT doc_id) AS n_articles, count(DISTINCT doc_id) FILTER (in_both) AS n_in_both
FROM used GROUP BY category"""

SHARED_ARTICLES = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS n
    FROM (SELECT DISTINCT doc_id, category FROM articles WHERE category IS NOT NULL)
)
SELECT x.category AS a, y.category AS b, count(*) AS n_both, x.n AS n_a, y.n AS n_b,
    count(*) / (x.n + y.n - count(*)) AS jaccard
FROM members x JOIN members y ON x.doc_id = y.doc_id AND x.category < y.category
GROUP BY x.category, y.category, x.n, y.n"""

MERGED_FILINGS = f"WITH {FILINGS} SELECT * FROM merged"

REFRESHED_FREQUENCIES = f"""
WITH {FILINGS},
texts AS (SELECT *, false AS is_new FROM starting UNION ALL SELECT *, true FROM merged),
{TOKENS}, {HASHED}
SELECT feature, count(*) FILTER (NOT is_new) AS df_before, count(*) FILTER (is_new) AS df_after,
    if(df_after >= 2, ln(((SELECT count(*) FROM merged) + 1) / (df_after + 1)), 0) AS idf
FROM (SELECT DISTINCT is_new, doc_id, split, category, feature FROM hashed)
GROUP BY feature"""
