"""DuckDB SQL equivalents of the k-fold splitting jobs."""

from pigeonhole.plans.inputs_sql import VECTORS

ARTICLE_FOLDS = """
SELECT row_id, doc_id, (('0x' || left(md5('58913:' || doc_id), 8))::BIGINT % 10)::INTEGER AS fold FROM articles"""

FOLD_SET_SIZES = f"""
WITH {VECTORS}
SELECT held_out::INTEGER AS fold, label,
    count(*) FILTER (fold = held_out) AS n_validation, count(*) FILTER (fold != held_out) AS n_training
FROM (SELECT label, fold, unnest(range(10)) AS held_out FROM sound WHERE fold BETWEEN 0 AND 9)
GROUP BY held_out, label"""
