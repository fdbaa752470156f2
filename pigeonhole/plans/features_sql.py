"""DuckDB SQL equivalents of the feature jobs that can be expressed in SQL."""

from pigeonhole.plans.inputs_sql import (
    ALL_TEXTS,
    HASHED,
    IDF,
    LABELLED_TEXTS,
    TOKENS,
    VECTORS,
)

_LABEL_INDEX_SQL = (
    "(row_number() OVER (ORDER BY count(*) DESC, category) - 1)::DOUBLE AS label"
)

LABELS = f"WITH {LABELLED_TEXTS} SELECT category, {_LABEL_INDEX_SQL}, count(*) AS n_rows FROM texts GROUP BY category"

BUCKET_COUNTS = f"""
WITH {ALL_TEXTS}, {TOKENS}, {HASHED}
SELECT row_id, feature, count(*) AS n FROM hashed GROUP BY row_id, feature"""

IDF_WEIGHTS = f"""
WITH {LABELLED_TEXTS}, {TOKENS}, {HASHED}
SELECT *, {IDF} AS idf FROM (SELECT feature, count(DISTINCT row_id) AS doc_freq FROM hashed GROUP BY feature)"""

TFIDF_WEIGHTS = f"""
WITH {LABELLED_TEXTS}, {TOKENS}, {HASHED},
numbers AS (SELECT category, {_LABEL_INDEX_SQL} FROM texts GROUP BY category),
counts AS (
    SELECT row_id, feature, split, category, count(*) AS n, count(*) OVER (PARTITION BY feature) AS doc_freq
    FROM hashed GROUP BY row_id, feature, split, category
)
SELECT * FROM (SELECT row_id, feature, split, label, n * {IDF} AS weight FROM counts JOIN numbers USING (category))
WHERE weight != 0"""

TEST_WEIGHTS_FROM_TRAINING = f"""
WITH {ALL_TEXTS}, {TOKENS}, {HASHED},
fitted AS (SELECT row_id, category FROM texts WHERE split = 'training' AND category IS NOT NULL),
numbers AS (SELECT category, {_LABEL_INDEX_SQL} FROM fitted GROUP BY category),
weights AS (
    SELECT feature, ln(((SELECT count(*) FROM fitted) + 1) / (count(DISTINCT row_id) + 1)) AS idf
    FROM hashed SEMI JOIN fitted USING (row_id) GROUP BY feature HAVING count(DISTINCT row_id) >= 2
)
SELECT row_id, feature, label, count(*) * idf AS weight
FROM hashed JOIN weights USING (feature) LEFT JOIN numbers USING (category)
WHERE split = 'test' AND idf != 0 GROUP BY row_id, feature, label, idf"""

VECTOR_STATUSES = f"""
WITH {VECTORS}
SELECT row_id, status, if(status = 'ok', len(list_filter(weights, lambda w: w > 0)), NULL)::INTEGER AS n_nonzero
FROM checked"""

SCALED_VALUES = f"""
WITH {VECTORS},
listed AS (SELECT row_id, split, unnest(indices) AS feature, unnest(weights) AS weight FROM sound),
ranges AS (
    SELECT feature, if(count(*) = (SELECT count(*) FROM sound WHERE split = 'training'), min(weight), 0) AS low,
        max(weight) AS high
    FROM listed WHERE split = 'training' AND weight != 0 GROUP BY feature
),
filled AS (
    SELECT row_id, split, feature, sum(weight) AS weight
    FROM (
        SELECT * FROM listed
        UNION ALL
        SELECT row_id, split, unnest((SELECT list(feature) FROM ranges WHERE low > 0)), 0 FROM sound
    )
    GROUP BY row_id, split, feature
)
SELECT row_id, feature, split, if(high = low, 0.5, (weight - low) / (high - low)) AS scaled
FROM filled JOIN ranges USING (feature) WHERE scaled != 0"""
