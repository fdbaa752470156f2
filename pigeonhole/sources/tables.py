"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "corpus_files": "path string, content binary, modified_at timestamp",
    "articles": "row_id bigint, doc_id bigint, split string, category string, text string, filed_at timestamp",
    "article_changes": """
        change_id bigint, doc_id bigint, split string, category string, change_kind string, text string,
        changed_at timestamp""",
    "lexicon_lines": "list_name string, line_no int, line string",
    "term_vectors": """
        row_id bigint, doc_id bigint, split string, category string, label double, fold int,
        indices array<int>, weights array<double>""",
    "holdout_predictions": """
        run_id bigint, classifier string, doc_id bigint, category string, label double, prediction double,
        scored_at timestamp""",
    "fold_predictions": """
        run_id bigint, classifier string, fold int, doc_id bigint, category string, label double,
        prediction double, scored_at timestamp""",
    "result_files": "path string, content string, modified_at timestamp",
    "tuning_trials": """
        trial_id bigint, search_id bigint, classifier string, config_no int, num_features int,
        smoothing double, max_depth int, max_bins int, num_trees int, impurity string, fold int,
        metric_name string, metric double, finished_at timestamp""",
    "annotated_texts": "text_id bigint, split string, text string, cuts array<int>",
}

# (stored, declared) type pairs that Spark converts losslessly on read.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp_ntz", "timestamp"),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, schema: str, source_name: str) -> None:
    """Validate the schema up front, raising an error that lists every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(schema):
        name = field.name
        expected_type = field.dataType.simpleString()
        if name not in actual_types:
            errors.append(f"column '{name}' ({expected_type}) is missing")
        elif (
            actual_types[name] != expected_type
            and (actual_types[name], expected_type) not in _COMPATIBLE_TYPES
        ):
            errors.append(
                f"column '{name}' is {actual_types[name]} but must be {expected_type}"
            )
    if errors:
        raise SchemaError(f"Cannot use {source_name}: {'; '.join(errors)}.")


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The stored schema is validated first, because the Parquet reader would fill a missing column with nulls.
    """
    path = table_path(data_dir, table_name)
    require_columns(spark.read.parquet(path), SCHEMAS[table_name], path)
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)
