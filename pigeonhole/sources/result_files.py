"""Parse experiment result files line by line from ``(path, content)`` rows.

Holdout predictions are stored in ``run_ID/CLASSIFIER/*.csv`` and cross-validation predictions in
``run_ID/CLASSIFIER/CV_FOLD/*.csv``. Parsing is stateless and needs no shuffle, so it works on both
batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    left,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    split,
    substr,
    substring_index,
    try_validate_utf8,
    when,
)

from pigeonhole.sources.file_tree import read_file_tree
from pigeonhole.sources.storage import materialize

FULL_HEADER = "class,label,prediction"
SHORT_HEADER = "label,prediction"
PREDICTION_TYPES = {
    "run_id": "bigint",
    "classifier": "string",
    "fold": "int",
    "category": "string",
    "label": "double",
    "prediction": "double",
}

_PATH_PATTERN = r"\Arun_([0-9]{1,18})/([^/]+)/(?:CV_([0-9]{1,9})/)?[^/._][^/]*\.csv\z"
_TEXT_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_NUMBER_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
_NUMBER_FIELDS_PATTERN = rf'(?:{_NUMBER_PATTERN}|"{_NUMBER_PATTERN}"),(?:{_NUMBER_PATTERN}|"{_NUMBER_PATTERN}")'


def read_result_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the result files under ``root`` into the ``(path, content, modified_at)`` rows the parser expects."""
    files = materialize(read_file_tree(spark, root, col("path").rlike(_PATH_PATTERN)))
    if files.isEmpty():
        raise FileNotFoundError(
            f"{root} holds no prediction files laid out as run_ID/CLASSIFIER[/CV_FOLD]/*.csv."
        )
    return files.withColumn("content", try_validate_utf8(col("content").cast("string")))


def parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per data line of each prediction file, with a ``reason`` if the line is rejected.

    A file that is unreadable or has an unrecognized header yields a single rejected row. Marker files,
    checksums and temporary files from incomplete writes are ignored.
    """
    prediction_files = files.where(col("path").rlike(_PATH_PATTERN)).select(
        "path",
        regexp_extract("path", _PATH_PATTERN, 1).alias("run_id"),
        regexp_extract("path", _PATH_PATTERN, 2).alias("classifier"),
        nullif(regexp_extract("path", _PATH_PATTERN, 3), lit("")).alias("fold"),
        regexp_extract(
            "content", rf"\A({FULL_HEADER}|{SHORT_HEADER})(?:\r?\n|\z)", 1
        ).alias("header"),
        "content",
    )
    header, line = col("header"), col("line")
    first_line = substring_index("content", "\n", 1)
    lines_to_validate = when(header != "", split("content", r"\r?\n")).otherwise(
        array(first_line)
    )
    lines = prediction_files.select(
        "*", posexplode(lines_to_validate).alias("place", "line")
    ).drop("content")
    reason = (
        when(header.isNull(), "unreadable")
        .when(header == "", "bad_header")
        .when(
            (header == FULL_HEADER)
            & ~line.rlike(rf"\A{_TEXT_FIELD_PATTERN},{_NUMBER_FIELDS_PATTERN}\z"),
            "bad_line",
        )
        .when(
            (header == SHORT_HEADER) & ~line.rlike(rf"\A{_NUMBER_FIELDS_PATTERN}\z"),
            "bad_line",
        )
    )
    filtered_lines = lines.where(
        "coalesce(header, '') = '' OR (place > 0 AND line != '')"
    )
    return filtered_lines.withColumns(
        {"line_no": col("place") + 1, "reason": reason}
    ).drop("place")


def get_valid_predictions(lines: DataFrame) -> DataFrame:
    """Convert valid lines to typed predictions, keeping duplicates. ``fold`` is null for holdout files."""
    # The two numeric fields contain no commas, so everything before them is the class field.
    numeric_fields = substring_index("line", ",", -2)
    class_field = left("line", length("line") - length(numeric_fields) - 1)
    parsed_df = lines.where("reason IS NULL").withColumns(
        {
            "category": class_field,
            "label": replace(substring_index(numeric_fields, ",", 1), lit('"')),
            "prediction": replace(substring_index("line", ",", -1), lit('"')),
        }
    )
    unquoted_df = parsed_df.withColumn(
        "category", nullif(_unquote(col("category")), lit(""))
    )
    return unquoted_df.select(
        *(col(name).cast(data_type) for name, data_type in PREDICTION_TYPES.items())
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine as ``(path, line_no, line, reason)``."""
    return lines.where("reason IS NOT NULL").select("path", "line_no", "line", "reason")


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
