"""Lossless CSV reader and writer for predictions. The ``category`` column is stored as ``class``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    translate,
    unbase64,
    when,
)
from pyspark.sql.types import StringType, StructType

from pigeonhole.execution import skew_aware_join
from pigeonhole.sources.storage import exists, write_table

# Escape quotes by doubling, preserve whitespace, and end records only on an unquoted line feed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap their size.
_ROWS_PER_FILE = 2_000_000
# Keeps directory names within the 255-byte file system limit after Base64 encoding and the column prefix.
_MAX_NAME_BYTES = 165


def write_predictions(
    predictions: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write predictions as CSV, overwriting existing output, and return them read back from the files.

    The output is partitioned by the ``partition_by`` columns, which must not be null. Each task
    writes its own files, so data skewed towards one classifier does not bottleneck on a single task.
    """
    string_cols = _string_partition_columns(predictions.schema, partition_by)
    encoded_df = predictions.withColumns(
        {name: _encode_partition_value(col(name)) for name in string_cols}
    )
    writer = (
        encoded_df.withColumnRenamed("category", "class")
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    writer.options(
        **_CSV_OPTIONS,
        maxRecordsPerFile=_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    ).csv(path)
    for name in string_cols:
        long_names_df = (
            predictions.where(octet_length(name) > _MAX_NAME_BYTES)
            .select(name)
            .distinct()
        )
        write_table(
            long_names_df.select(_encode_partition_value(col(name)), name).toDF(
                name, "long_name"
            ),
            _long_names_path(path, name),
        )
    return read_predictions(
        predictions.sparkSession, path, predictions.schema, partition_by
    )


def read_predictions(
    spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of ``write_predictions``, failing on a mismatched header or a malformed record."""
    csv_schema = StructType()
    for field in schema:
        csv_schema.add(
            "class" if field.name == "category" else field.name, field.dataType
        )
    # Use a null sentinel that never occurs in the data, so an empty field reads as null and "" as the empty string.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    df = (
        spark.read.schema(csv_schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path)
    )
    for name in _string_partition_columns(schema, partition_by):
        decoded_value = when(
            col(name).startswith("~"),
            unbase64(translate(name, "-_~", "+/")).cast("string"),
        )
        if exists(spark, _long_names_path(path, name)):
            df = skew_aware_join(
                df, spark.read.parquet(_long_names_path(path, name)), [name], "left"
            )
            decoded_value = coalesce("long_name", decoded_value)
        df = df.withColumn(name, coalesce(decoded_value, name)).drop("long_name")
    return df.withColumnRenamed("class", "category").select(*schema.names)


def _encode_partition_value(value: Column) -> Column:
    """Encode a partition value using only ASCII characters that Spark doesn't escape.

    Path-safe values are unchanged; others become ``~`` plus their URL-safe Base64. Values over the length
    limit become ``~~`` plus their SHA-256 hash, resolved through a hidden lookup table in the same directory.
    """
    value_bytes = value.cast("binary")
    return (
        when(
            octet_length(value) > _MAX_NAME_BYTES,
            concat(lit("~~"), sha2(value_bytes, 256)),
        )
        .when(value.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_.-]*\z"), value)
        .otherwise(concat(lit("~"), translate(base64(value_bytes), "+/=\r\n", "-_")))
    )


def _long_names_path(path: str, column: str) -> str:
    return f"{path}/_long_names/{column}"


def _string_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> list[str]:
    return [name for name in partition_by if schema[name].dataType == StringType()]
