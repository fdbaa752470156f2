"""DuckDB SQL equivalents of the monitoring streams' final output tables."""

from pigeonhole.plans.inputs_sql import WORDS
from pigeonhole.plans.reports_sql import HAS_LABEL_AND_PREDICTION, FOLD_FILES

VOCABULARY_GROWTH = f"""
WITH dated AS (
    SELECT make_timestamp(epoch_us(filed_at))::DATE AS day, {WORDS} AS words FROM articles WHERE text IS NOT NULL
),
daily AS (SELECT day, sum(len(words))::BIGINT AS n_words FROM dated GROUP BY day),
first_days AS (SELECT term, min(day) AS day FROM (SELECT day, unnest(words) AS term FROM dated) GROUP BY term)
SELECT day, n_words, count(term) AS new_words, (sum(count(term)) OVER (ORDER BY day))::BIGINT AS vocab_size,
    0.3::DOUBLE * vocab_size AS budget
FROM daily LEFT JOIN first_days USING (day) GROUP BY day, n_words"""

FOLD_FILE_SCORES = f"WITH {FOLD_FILES} SELECT * FROM scores"

HOURLY_ACCURACY = f"""
SELECT classifier, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start, count(*) AS n_rows,
    count(*) FILTER (label = prediction) AS n_right, n_right / n_rows AS accuracy
FROM holdout_predictions WHERE {HAS_LABEL_AND_PREDICTION} GROUP BY classifier, hour_start"""
