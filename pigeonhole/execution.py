"""DataFrame execution utilities shared by the operators: parallelism, caching, joins and ranking."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from pigeonhole.sources.storage import materialize

MAX_BROADCAST_BYTES = 64 << 20
MAX_ROWS_RANKED_IN_ONE_TASK = 1_000_000
# Any key outside the 5,000 most frequent accounts for less than 0.02% of the rows.
_MAX_SALTED_KEYS = 5_000
_ROWS_PER_SALT = 100_000
_SMALL_INPUT_BYTES_PER_CORE = 4 << 20
_INPUT_BYTES_PER_RANGE = 24 << 20
_MIN_ROWS_PER_RANGE = 1_000


def run_concurrently(*actions: Callable[[], Any], spark: SparkSession) -> list[Any]:
    """Run independent actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if the input is too small to keep them busy.

    The size is estimated from plan statistics. Large inputs are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if _estimate_input_bytes(rows) < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else rows
    )


def repartition_by_key_range(
    rows: DataFrame, n_rows: int, key: str, row_id: str
) -> DataFrame:
    """Range-partition rows evenly, with few distinct keys per partition. A hot key spans several partitions."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # A source without statistics reports a huge size, so also cap the partition count based on the row count.
    n_partitions = min(
        _estimate_input_bytes(rows) / _INPUT_BYTES_PER_RANGE,
        n_rows / _MIN_ROWS_PER_RANGE,
    )
    return rows.repartitionByRange(
        n_cores * max(math.ceil(n_partitions / n_cores), 1), key, xxhash64(row_id)
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).computeStats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Repartitioning with an explicit count stops AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame, *columns: str | Column) -> Iterator[DataFrame]:
    """Select the given columns and cache the result for the duration of a ``with`` block."""
    cached_df = rows.select(*columns).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


class _PickledWithCode:
    """Wrapper that unpickles to the wrapped value, even where the value's classes can't be imported."""

    def __init__(self, value: Any) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package to Python tasks. The caller must ensure it is small enough."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


@contextmanager
def sharing(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Like :func:`share`, but the broadcast is destroyed at the end of a ``with`` block."""
    broadcast = share(spark, value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def skew_aware_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with potentially skewed join keys to a materialized table that has few rows per key.

    The table's size is estimated first. A small table is broadcast to avoid shuffling the rows. A
    large one uses a shuffle join, with each hot key salted in proportion to its row count.
    """
    if _estimate_table_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_rows: str | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread it across tasks in proportion to its row count.

    ``n_rows`` names a column of ``table`` with precomputed row counts per key, which saves a pass over ``rows``.
    """
    counts = (
        table.select(*on, col(n_rows).alias("count"))
        if n_rows
        else rows.groupBy(*on).count()
    )
    salts = counts.select(*on, ceil(col("count") / _ROWS_PER_SALT).alias("n_salts"))
    hot_keys = F.broadcast(
        materialize(
            salts.where("n_salts > 1").orderBy(desc("n_salts")).limit(_MAX_SALTED_KEYS)
        )
    )
    n_salts = coalesce("n_salts", lit(1))
    salted = rows.join(hot_keys, list(on), "left").withColumn(
        "salt", pmod(xxhash64(*rows.columns), n_salts)
    )
    replicated = table.join(hot_keys, list(on), "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [*on, "salt"], how)
        .drop("salt")
    )


def _estimate_table_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size of a table with numeric, string and numeric array columns."""
    size_exprs = [str(8 + 8 * len(table.columns))]
    size_exprs += [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    size_exprs += [
        f"8L * greatest(size(`{name}`), 0)"
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    return table.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add zero-based row numbers. ``order_by`` must define a total order, and ``rows`` should be cheap to recompute.

    Large inputs are range-partitioned, numbered per partition and offset by the row count of preceding partitions.
    """
    if rows.count() <= MAX_ROWS_RANKED_IN_ONE_TASK:
        return (
            rows.coalesce(1)
            .sortWithinPartitions(*order_by)
            .withColumn(output_col, monotonically_increasing_id())
        )
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    rows_before = F.sum("count").over(Window.orderBy("range_no")) - col("count")
    offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select("range_no", rows_before.alias("rows_before"))
    )
    row_number = (
        col("rows_before")
        + F.row_number().over(Window.partitionBy("range_no").orderBy(*order_by))
        - 1
    )
    return partitioned.join(F.broadcast(offsets), "range_no").select(
        *rows.columns, row_number.alias(output_col)
    )


def fingerprint(rows: DataFrame) -> str:
    """Return the row count and a content hash that is independent of row order and partitioning."""
    n_rows, hash_sum = rows.agg(
        count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows} rows, {int(hash_sum or 0) % 2**64:016x}"


def max_row_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row that sorts last for each key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in key]
    max_rows = rows.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("winner")
    )
    return max_rows.select(*key, "winner.*").select(*rows.columns)


def explode_pairs(df: DataFrame, array_col: str, rebalance: bool = False) -> DataFrame:
    """Explode an array column into one row per pair of elements, with ``a`` sorting before ``b``.

    Intended for pairwise reports on classifiers or categories. Callers aggregate first, so each array
    holds the items being compared, never documents or predictions, and yields no more pairs than the
    report has rows. ``rebalance`` distributes the pairs of a long array across tasks.
    """
    other_cols = [name for name in df.columns if name != array_col]
    sorted_df = df.withColumn(array_col, sort_array(array_col))
    exploded = sorted_df.select("*", posexplode(array_col).alias("place", "a"))
    suffixes = exploded.select(
        *other_cols,
        "a",
        F.slice(array_col, col("place") + 2, size(array_col)).alias("later"),
    )
    return (suffixes.hint("rebalance") if rebalance else suffixes).select(
        *other_cols, "a", explode("later").alias("b")
    )
