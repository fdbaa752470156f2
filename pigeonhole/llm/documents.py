"""Document join keys and row-wrapping helpers shared by the operators.

Results are keyed by id and a hash of the text, so they join to the right row even when ids are duplicated
or null. The caller's columns are nested in one struct to avoid name collisions with intermediate columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)

DOC_KEY = ["doc_no", "text_key"]
# Sentinel that makes null ids sort last.
MAX_INT64 = 2**63 - 1


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_as_utf8() -> Column:
    """Return the text as a binary column named ``utf8``."""
    return text_or_empty().cast("binary").alias("utf8")


def id_sort_key(id_column: str) -> Column:
    """Cast an id to a non-null bigint sort key that orders null ids last."""
    return coalesce(col(id_column).cast("bigint"), lit(MAX_INT64))


def key_columns() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY`` columns."""
    return [
        id_sort_key("doc_id").alias("doc_no"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def row_order(df: DataFrame) -> Column:
    """Return a monotonically increasing id that follows the write order of a Parquet table.

    Spark reads the largest files first, so the write order has to be recovered from the part file number
    and row index. Rows from other sources are numbered in the order they are read.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return monotonically_increasing_id()
    file_no = regexp_extract(metadata["file_name"], r"^part-(\d{1,9})", 1).try_cast(
        "bigint"
    )
    return shiftleft(coalesce(file_no, lit(0)), 32) + metadata["row_index"]


def wrap_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all columns in the ``row`` struct and select ``extra_cols`` alongside it."""
    return df.select(*extra_cols, struct("*").alias("row"))


def unwrap_rows(wrapped: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing any columns of the same name."""
    field_names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    original_cols = [col("row").getField(name).alias(name) for name in field_names]
    return wrapped.select(
        *original_cols, *[column.alias(name) for name, column in extra_cols.items()]
    )


def deduplicate_by_key(wrapped: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deterministically keep one wrapped row per key."""
    non_text_json = to_json(col("row").withField("text", lit(0)))
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(xxhash64(non_text_json))
    )
    return wrapped.withColumn("place", row_number).where("place = 1").drop("place")
