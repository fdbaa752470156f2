"""Contiguous, size-balanced sharding using global prefix sums. Runs entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    when,
)

from pigeonhole.llm.documents import (
    DOC_KEY,
    key_columns,
    deduplicate_by_key,
    unwrap_rows,
    text_as_utf8,
    wrap_rows,
)
from pigeonhole.llm.prefix_sums import with_prefix_sums, with_serial_id
from pigeonhole.sources.storage import materialize, scratch_tables


def assign_shards(
    docs: DataFrame, n_shards: int, by_content: bool = False
) -> DataFrame:
    """Assign documents to ``n_shards`` contiguous shards of approximately equal byte size.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one separator), ``text_crc32``,
    ``shard``, ``slot`` (consecutive from 0), ``byte_offset`` within the shard and the ``DOC_KEY`` columns. Documents
    are assigned by midpoint, so no shard's size differs from the mean by more than the largest document's size.

    Documents are ordered by ``doc_id``. With ``by_content`` they are ordered by text hash, which shuffles
    the corpus and colocates identical texts. A group of identical texts is then split across shards only
    if its total size exceeds the largest document's, since keeping it together would unbalance the shards.

    Null texts are treated as empty. Null ids sort last, and duplicate rows each get a slot. Other columns
    are ignored. Some shards are empty if there are too few documents or if one spans several shard boundaries.
    Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    size = (octet_length(text_as_utf8()).cast("bigint") + 1).alias("size")
    doc_metadata = docs.select(
        col("doc_id").cast("bigint"),
        size,
        crc32(text_as_utf8()).alias("text_crc32"),
        *key_columns(),
    )
    order_by = [*(reversed(DOC_KEY) if by_content else DOC_KEY), "serial"]
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(with_serial_id(doc_metadata))
        total_bytes, max_doc_bytes = doc_sizes.agg(F.sum("size"), F.max("size")).first()
        doc_offsets = materialize(
            with_prefix_sums(
                doc_sizes, order_by, bytes_before=col("size"), rows_before=lit(1)
            )
        )

    def compute_shard(start: Column, length: Column) -> Column:
        # Use decimal arithmetic because the byte offset times the shard count can exceed 2^63.
        doubled_midpoint = (2 * start + length).cast("decimal(20, 0)")
        return call_function(
            "div", doubled_midpoint * n_shards, lit(2 * (total_bytes or 1))
        ).cast("int")

    assigned = doc_offsets.withColumn(
        "shard", compute_shard(col("bytes_before"), col("size"))
    )
    if by_content:
        should_colocate = (F.min("shard") < F.max("shard")) & (
            F.sum("size") <= lit(max_doc_bytes)
        )
        group_shard = when(
            should_colocate, compute_shard(F.min("bytes_before"), F.sum("size"))
        ).alias("home")
        # Small enough to broadcast: at most one group per shard boundary.
        shard_overrides = materialize(
            assigned.groupBy("text_key").agg(group_shard).where("home IS NOT NULL")
        )
        assigned = assigned.join(
            broadcast(shard_overrides), "text_key", "left"
        ).withColumn("shard", coalesce("home", "shard"))
    shard_starts = F.min("rows_before").alias("first_row"), F.min("bytes_before").alias(
        "origin"
    )
    return assigned.join(
        broadcast(assigned.groupBy("shard").agg(*shard_starts)), "shard"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (col("rows_before") - col("first_row")).alias("slot"),
        (col("bytes_before") - col("origin")).alias("byte_offset"),
        *DOC_KEY,
    )


def write_shards(docs: DataFrame, layout: DataFrame, path: str) -> None:
    """Write documents to a new Parquet directory, partitioned into ``shard=N`` subdirectories according to ``layout``.

    Multiple tasks may write to one shard. Reading its files in filename order yields rows in slot order.
    Existing ``shard`` and ``slot`` columns are overwritten. Rows with the same id and text all take their
    other columns from a single one of those rows.
    """
    assigned = layout.select(*DOC_KEY, "shard", "slot").join(
        deduplicate_by_key(wrap_rows(docs, *key_columns()), DOC_KEY), DOC_KEY
    )
    sharded_docs = unwrap_rows(assigned, shard=col("shard"), slot=col("slot"))
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
