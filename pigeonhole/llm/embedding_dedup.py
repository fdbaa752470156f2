"""Find near-duplicate vectors with random-hyperplane LSH (Charikar 2002) and exact cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pigeonhole.execution import salted_join, repartition_if_small
from pigeonhole.llm.arrays import group_starts, to_dense_matrix, chunk_ranges
from pigeonhole.llm.components import (
    connected_components,
    merge_roots,
    with_component_min,
)
from pigeonhole.llm.vectors import l2_normalize, dot, is_finite
from pigeonhole.sources.storage import materialize, scratch_tables

_FEWEST_BITS, _MOST_BITS = 12, 40
_PROJECTIONS_PER_CHUNK = 1 << 21
_ROWS_PER_PRODUCT = 128
_ROUNDING_MARGIN = 1e-9
_TILE_KEY = ["bucket", "low_block", "high_block"]


@dataclass(frozen=True)
class HyperplaneLSH:
    """LSH with ``n_tables`` hash tables, each keyed by the signs of ``n_bits`` random projections of a vector."""

    n_tables: int
    n_bits: int
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, n_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> HyperplaneLSH:
        """Choose enough bits that unrelated vectors rarely collide, and enough tables for ``recall`` at the threshold."""
        n_bits = min(max(n_vectors.bit_length() + 4, _FEWEST_BITS), _MOST_BITS)
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
        return cls(
            math.ceil(math.log(1 - recall) / math.log(miss_prob)) if miss_prob else 1,
            n_bits,
            seed,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each hash table, with the table index in the upper bits."""
        # Rounding to integers makes the products exact, so signs don't depend on a batch's summation order.
        normals = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.n_tables * self.n_bits)
        )
        planes = np.rint(normals * 2**12)
        points = np.rint(vectors * 2**20)
        keys = np.empty((len(points), self.n_tables), np.int64)
        for start, end in chunk_ranges(
            np.full(len(points), planes.shape[1]), _PROJECTIONS_PER_CHUNK
        ):
            sign_bits = (points[start:end] @ planes > 0).reshape(
                -1, self.n_tables, self.n_bits
            )
            keys[start:end] = sign_bits @ 2.0 ** np.arange(self.n_bits)
        return keys | np.arange(self.n_tables) << self.n_bits


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.9999,
    seed: int = 0,
    block_rows: int = 1024,
) -> DataFrame:
    """Group rows ``(vec_id, embedding)`` into components connected by cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall`` at any corpus size. Recall is higher for
    closer pairs, and pairs below the threshold are never linked. Returns one row per input row: ``vec_id``, ``n_links``
    (directly linked rows), ``component_id`` (the component's smallest id) and ``kept`` (whether the two ids match).

    Identical vectors are deduplicated before comparison. Near duplicates in a hot bucket (over ``block_rows``
    vectors) are compared with their centroid instead of pairwise. The rest of the bucket is split into blocks
    across tasks. Tasks emit counts and spanning edges, never all pairs.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked, nor are
    vectors of different dimensions. Duplicate rows link to each other. A row with a null id links normally,
    but is kept only if every id in its component is null. Extra columns are ignored. Empty input
    returns an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1], and recall in (0, 1).")
    rows = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    valid_rows = rows.where(is_valid)
    with scratch_tables(embeddings.sparkSession) as store:
        vector_counts = valid_rows.groupBy("embedding").agg(
            F.min("vec_id").alias("first_id"), count("*").alias("n_copies")
        )
        unique_vectors = store(
            vector_counts.withColumn("node", monotonically_increasing_id())
        )
        lsh = HyperplaneLSH.for_corpus(unique_vectors.count(), threshold, recall, seed)
        # Each vector starts as a singleton core. Only vectors in hot buckets can be reassigned.
        nodes = unique_vectors.withColumns({"core": col("node"), "n_in_core": lit(0)})
        candidates = _find_candidate_buckets(nodes, lsh, store)
        if not (
            hot_buckets := candidates.where(col("n_vectors") > block_rows)
        ).isEmpty():
            nodes = store(_with_cores(unique_vectors, hot_buckets, threshold, store))
            candidates = _find_candidate_buckets(nodes, lsh, store)
        tiles = (
            _assign_tiles(nodes, candidates, block_rows)
            .repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
        )
        schema = "a bigint, b bigint, n_near bigint"
        verified = tiles.mapInArrow(
            lambda batches: _verify_candidates(batches, lsh, threshold), schema
        )
        edges = store(
            verified.union(
                nodes.where("n_in_core > 0").select("node", "core", "n_in_core")
            )
        )
        neighbour_counts = edges.groupBy(col("a").alias("node")).agg(
            F.sum("n_near").alias("n_near")
        )
        components = with_component_min(
            unique_vectors.select("node", "first_id"), edges, "first_id"
        )
        node_stats = unique_vectors.join(components, "node").join(
            neighbour_counts, "node", "left"
        )
        n_links = (col("n_copies") - 1 + coalesce("n_near", lit(0))).alias("n_links")
        vector_results = materialize(
            node_stats.select("embedding", "n_copies", n_links, "smallest")
        )
    valid_results = salted_join(
        valid_rows, vector_results, ["embedding"], n_rows="n_copies"
    )
    invalid_results = rows.where(~is_valid).select("vec_id", lit(0), "vec_id")
    result = valid_results.select(
        "vec_id", "n_links", col("smallest").alias("component_id")
    ).union(invalid_results)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _find_candidate_buckets(
    nodes: DataFrame, lsh: HyperplaneLSH, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per node and bucket, for buckets with more than one core. Only ids are shuffled.

    Rows include the bucket's size (``n_vectors``), smallest node (``first_node``) and ``main_core`` count (``n_inside``).
    """

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        keys = lsh.buckets(_rescale_vectors(vectors))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * lsh.n_tables, keys.ravel()
        )

    buckets = arrow_udf(compute_buckets, "array<bigint>")("embedding")
    entries = store(
        repartition_if_small(nodes).select(
            "node", "core", "n_in_core", explode_outer(buckets).alias("bucket")
        )
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("n_vectors"), F.min("node").alias("first_node")
    )
    core_counts = (
        entries.where("n_in_core > 0")
        .groupBy("bucket", "core")
        .count()
        .groupBy("bucket")
    )
    main_cores = core_counts.agg(
        expr("max(struct(count AS n_inside, core AS main_core)) AS main")
    ).select("bucket", "main.*")
    bucket_stats = (
        bucket_sizes.where("n_vectors > 1")
        .join(main_cores, "bucket", "left")
        .fillna(0, "n_inside")
    )
    return store(
        salted_join(
            entries,
            store(bucket_stats.where("n_vectors > n_inside")),
            ["bucket"],
            n_rows="n_vectors",
        )
    )


def _with_cores(
    unique_vectors: DataFrame,
    hot_buckets: DataFrame,
    threshold: float,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add each vector's ``core`` and ``n_in_core``, the number of rows represented by the core's other vectors.

    Hot buckets that share vectors form a cluster. Its core is the set of vectors within half the threshold
    angle of its centroid. By the triangle inequality, every pair in a core meets the threshold.
    """
    roots = connected_components(hot_buckets.selectExpr("node AS a", "first_node AS b"))
    members = unique_vectors.join(
        roots.union(roots.select("root", "root").distinct()), "node"
    )
    unit_vectors = store(
        members.select(
            "node", "n_copies", "root", l2_normalize("embedding").alias("unit")
        )
    )
    with_dims = unit_vectors.withColumn("width", size("unit"))
    cluster_key = ["root", "width"]
    dim_sums = (
        with_dims.select(*cluster_key, posexplode("unit"))
        .groupBy(*cluster_key, "pos")
        .agg(F.sum("col").alias("sum"))
    )
    vector_sums = dim_sums.groupBy(*cluster_key).agg(
        sort_array(collect_list(struct("pos", "sum")))["sum"].alias("total")
    )
    centroids = store(
        vector_sums.select(*cluster_key, l2_normalize("total").alias("centre"))
    )
    is_in_core = (
        dot("unit", "centre") >= math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    )
    core_members = store(
        salted_join(with_dims, centroids, cluster_key)
        .where(is_in_core)
        .select(*cluster_key, "node", "n_copies")
    )
    cores = store(
        core_members.groupBy(*cluster_key).agg(
            F.min("node").alias("core"), F.sum("n_copies").alias("n_rows")
        )
    )
    assignments = salted_join(core_members, cores, cluster_key).selectExpr(
        "node", "core", "n_rows - n_copies AS n_in_core"
    )
    return (
        unique_vectors.join(assignments, "node", "left")
        .withColumn("core", coalesce("core", "node"))
        .fillna(0, "n_in_core")
    )


def _assign_tiles(
    nodes: DataFrame, candidates: DataFrame, block_rows: int
) -> DataFrame:
    """Replicate each vector to its tiles (block pairs to compare), skipping pairs within the main core."""
    n_outer_blocks = ceil((col("n_vectors") - col("n_inside")) / block_rows)
    n_core_blocks = ceil(col("n_inside") / block_rows)
    is_in_main_core = col("core") == col("main_core")
    node_hash = xxhash64("node")
    block = (
        when(is_in_main_core, n_outer_blocks + pmod(node_hash, n_core_blocks))
        .otherwise(pmod(node_hash, n_outer_blocks))
        .alias("block")
    )
    n_partners = (
        when(is_in_main_core, n_outer_blocks)
        .otherwise(n_outer_blocks + n_core_blocks)
        .alias("n_partners")
    )
    assignments = candidates.groupBy("node").agg(
        collect_list(struct("bucket", block, n_partners)).alias("places")
    )
    node_blocks = nodes.join(assignments, "node").select(
        "node", "core", "n_copies", "embedding", inline("places")
    )
    block_pairs = node_blocks.withColumn(
        "partner", explode(sequence(lit(0), col("n_partners") - 1))
    )
    low = least("block", "partner").alias("low_block")
    high = greatest("block", "partner").alias("high_block")
    return block_pairs.select(
        "bucket", low, high, "block", "node", "core", "n_copies", "embedding"
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rescale to doubles with magnitude below 1. Power-of-two scaling preserves cosines and keeps squares in range."""
    matrix = to_dense_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], lsh: HyperplaneLSH, threshold: float
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        # Buffer the last tile, since it may continue in the next batch.
        last_tile_start = _tile_starts(rows)[-1]
        buffered = rows.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield _find_edges_in_tiles(rows.slice(0, last_tile_start), lsh, threshold)
    if buffered:
        yield _find_edges_in_tiles(pa.Table.from_batches(buffered), lsh, threshold)


def _tile_starts(rows: pa.Table) -> np.ndarray:
    return np.unique(
        np.concatenate([group_starts(rows[name].to_numpy()) for name in _TILE_KEY])
    )


def _find_edges_in_tiles(
    rows: pa.Table, lsh: HyperplaneLSH, threshold: float
) -> pa.RecordBatch:
    """Return each linked node ``a``, its local component root ``b`` and its count of newly matched rows."""
    vectors = _rescale_vectors(rows["embedding"])
    n_copies = rows["n_copies"].to_numpy()
    nodes, first_row_idx, node_idx = np.unique(
        rows["node"].to_numpy(), return_index=True, return_inverse=True
    )
    buckets_by_table = np.ascontiguousarray(lsh.buckets(vectors[first_row_idx]).T)
    table_idx = rows["bucket"].to_numpy() >> lsh.n_bits
    roots = np.arange(len(nodes))
    neighbour_counts = np.zeros(len(nodes), np.int64)
    for a, b in _close_rows(rows, vectors, threshold):
        # Count each pair only in the first hash table where it collides.
        for earlier_table in range(table_idx[a].max(initial=0)):
            buckets = buckets_by_table[earlier_table]
            is_new = (buckets[node_idx[a]] != buckets[node_idx[b]]) | (
                table_idx[a] <= earlier_table
            )
            a, b = a[is_new], b[is_new]
            if not len(a):
                break
        np.add.at(
            neighbour_counts, node_idx[np.append(a, b)], n_copies[np.append(b, a)]
        )
        roots = merge_roots(roots, node_idx[a], node_idx[b])
    return pa.record_batch(
        {"a": nodes, "b": nodes[roots], "n_near": neighbour_counts}
    ).filter(neighbour_counts > 0)


def _close_rows(
    rows: pa.Table, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the row indices of each tile's candidate pairs whose cosine similarity meets the threshold."""
    tile_starts = _tile_starts(rows)
    tile_end = np.repeat(
        np.append(tile_starts[1:], len(rows)), np.diff(tile_starts, append=len(rows))
    )
    block = rows["block"].to_numpy()
    is_diagonal_tile = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    squared_norms = (vectors * vectors).sum(axis=1)
    cores = rows["core"].to_numpy()
    for start in range(0, len(rows), _ROWS_PER_PRODUCT):
        left = slice(start, start + _ROWS_PER_PRODUCT)
        right = slice(start, tile_end[left][-1])
        cosines = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
        )
        a, b = np.add(np.nonzero(np.triu(cosines >= threshold, 1)), start)
        is_candidate = (
            (b < tile_end[a])
            & (is_diagonal_tile[a] | (block[a] != block[b]))
            & (dims[a] == dims[b])
        )
        is_candidate &= cores[a] != cores[b]
        yield a[is_candidate], b[is_candidate]
