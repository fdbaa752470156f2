"""DuckDB reference queries for the vocabulary jobs."""

from pigeonhole.plans.inputs_sql import (
    ALL_TEXTS,
    FILES,
    HASHED,
    IDF,
    LABELLED_TEXTS,
    LEXICON,
    TOKENS,
    WORDS,
)

STRIPPED_TEXTS = f"""
WITH {LEXICON}
SELECT row_id, translate(regexp_replace(trim(lower(text), ' '), ' +', ' ', 'g'),
    (SELECT marks FROM lexicon), (SELECT repeat(' ', length(marks)) FROM lexicon)) AS stripped
FROM articles"""

FILTERED_TOKENS = f"""
WITH {ALL_TEXTS}, {TOKENS}
SELECT row_id, len(all_tokens)::INTEGER AS n_tokens, len(kept_tokens)::INTEGER AS n_kept,
    coalesce(list_aggregate(kept_tokens, 'string_agg', ' '), '') AS kept
FROM tokenized"""

WORD_COUNTS = f"SELECT term, count(*) AS n FROM (SELECT unnest({WORDS}) AS term FROM articles) GROUP BY term"

VOCABULARY_SUMMARY = f"""
WITH {FILES}
SELECT (SELECT count(text) FROM listed) AS n_files, (SELECT count(*) - count(text) FROM listed) AS n_skipped,
    count(*) AS n_words, count(DISTINCT term) AS vocab_size, 0.3::DOUBLE * count(DISTINCT term) AS budget
FROM (SELECT unnest({WORDS}) AS term FROM listed)"""

COLLIDING_TOKENS = f"""
WITH {LABELLED_TEXTS}, {TOKENS}, {HASHED}
SELECT feature, count(*) AS n_tokens, sum(n)::BIGINT AS n_occurrences,
    first(token ORDER BY n DESC, token) AS top_token, max(n) / sum(n) AS top_share
FROM (SELECT feature, token, count(*) AS n FROM hashed GROUP BY feature, token)
GROUP BY feature HAVING count(*) > 1"""

TOP_TOKENS = f"""
WITH {LABELLED_TEXTS}, {TOKENS},
frequencies AS (SELECT token, count(DISTINCT row_id) AS doc_freq FROM tokens WHERE token != '' GROUP BY token),
scored AS (
    SELECT category, token, n, n * {IDF} AS score
    FROM (SELECT category, token, count(*) AS n FROM tokens GROUP BY category, token) JOIN frequencies USING (token)
    WHERE doc_freq >= 2
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY round(score, 6) DESC, token))::INTEGER AS rank,
    token, n, score
FROM scored QUALIFY rank <= 20"""

UNSEEN_TEST_TOKENS = f"""
WITH {LABELLED_TEXTS}, {TOKENS},
tested AS (
    SELECT row_id, token, token NOT IN (SELECT token FROM tokens WHERE split = 'training') AS unseen
    FROM tokens WHERE split = 'test' AND token != ''
)
SELECT category, count(DISTINCT row_id) AS n_rows, count(token) AS n_tokens, count(*) FILTER (unseen) AS n_unseen,
    count(DISTINCT token) FILTER (unseen) AS n_unseen_distinct, n_unseen / nullif(n_tokens, 0) AS unseen_share
FROM texts LEFT JOIN tested USING (row_id) WHERE split = 'test' GROUP BY category"""
