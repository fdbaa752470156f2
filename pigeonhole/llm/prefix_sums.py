"""Distributed prefix sums that avoid moving the whole DataFrame to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from pigeonhole.sources.storage import materialize


def with_serial_id(df: DataFrame) -> DataFrame:
    """Add a unique ``serial`` id, stable once materialized, so that range partitioning can split duplicate rows."""
    return df.withColumn("serial", monotonically_increasing_id())


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add one column per keyword argument with its exclusive prefix sum. ``order_by`` must define a total order.

    Rows are range-partitioned and materialized so that retried tasks see the same partitions. Per-partition
    totals give each partition its base offset. The input is scanned twice, so pass a materialized DataFrame.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", spark_partition_id())
    )
    totals = partitioned.groupBy("range_no").agg(
        *[F.sum(value).alias(name) for name, value in values.items()]
    )
    global_window = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base_offset = struct(
        *[(F.sum(name).over(global_window) - col(name)).alias(name) for name in values]
    )
    local_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = [
        (col("base")[name] + F.sum(value).over(local_window) - value).alias(name)
        for name, value in values.items()
    ]
    partition_offsets = broadcast(totals.select("range_no", base_offset.alias("base")))
    return partitioned.join(partition_offsets, "range_no").select(
        *df.columns, *prefix_sums
    )
