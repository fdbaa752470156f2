"""Exact top-k search by inner product, with vector-approximation files (Weber et al. 1998)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from pigeonhole.execution import get_shuffle_partitions
from pigeonhole.llm.arrays import flatten_binary, to_dense_matrix
from pigeonhole.llm.prefix_sums import with_serial_id
from pigeonhole.llm.vectors import is_finite
from pigeonhole.sources.storage import materialize

_COMPONENTS_PER_BLOCK = 1 << 20
_MAX_BLOCK_ROWS = 1 << 14
_QUERIES_PER_SCAN = 64
# Widen bounds by this fraction of the maximum possible score, well above any floating-point error.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class QuantizationGrid:
    """A uniform scalar quantizer whose cells span the corpus minimum to maximum in each dimension."""

    low: np.ndarray
    step: np.ndarray
    n_cells: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize each component to its cell index."""
        scaled = (vectors - self.low) / np.where(self.step > 0, self.step, 1)
        return np.minimum(scaled, self.n_cells - 1).astype(np.uint8)

    def centres(self, cells: np.ndarray) -> np.ndarray:
        """Return the midpoint of each cell."""
        return self.low + (cells + 0.5) * self.step

    def slack(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum score error when a vector is approximated by its cell centres."""
        magnitude_bound = np.abs(self.low) + self.step * self.n_cells
        return np.abs(queries) @ (self.step / 2 + _ROUNDING_MARGIN * magnitude_bound)


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of vectors and their quantized approximations (a one-byte cell index per dimension)."""

    rows: DataFrame
    grid: QuantizationGrid
    n_rows: int

    @classmethod
    def build(cls, embeddings: DataFrame, bits: int = 8) -> VectorIndex:
        """Index ``(vec_id, embedding)`` rows on a grid of ``2 ** bits`` cells per dimension.

        Rows with a null id, a null vector, or null or non-finite components are dropped. Short and empty
        vectors are zero-padded. Duplicate rows are indexed separately. Other input columns are ignored.
        Empty input gives an index that returns no results.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must lie between 1 and 8.")
        valid_embeddings = _filter_valid_embeddings(embeddings)
        components = valid_embeddings.select(
            posexplode("embedding").alias("dimension", "x")
        )
        dimension_stats = components.groupBy("dimension").agg(
            F.min("x"), F.max("x"), count("*")
        )
        n_rows = valid_embeddings.count()
        _, low, high, counts = (
            np.array(sorted(dimension_stats.collect()), np.float64).reshape(-1, 4).T
        )
        is_padded = counts < n_rows
        low = np.where(is_padded, np.minimum(low, 0), low)
        high = np.where(is_padded, np.maximum(high, 0), high)
        grid = QuantizationGrid(low, (high - low) / 2**bits, 2**bits)

        def quantize_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(
                [
                    row.tobytes()
                    for row in grid.cells(to_dense_matrix(vectors, len(grid.low)))
                ],
                pa.binary(),
            )

        quantized = valid_embeddings.withColumn(
            "cells", arrow_udf(quantize_batch, "binary")("embedding")
        )
        return cls(materialize(with_serial_id(quantized)), grid, n_rows)

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_rows: int | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending ``vec_id``. Queries are filtered and padded as in :meth:`build`. Scores
        are 64-bit integers if both sides have integer components, and doubles otherwise.

        Each task pairs one query block with one index block, of about ``block_rows`` rows each. It bounds
        every score using the quantized vectors, then computes exact scores in descending order of upper
        bound until the kth result exceeds all remaining bounds. Each task emits only those k rows per query.
        """
        if k < 1:
            raise ValueError("k must be positive.")
        grid = self.grid
        valid_queries = materialize(with_serial_id(_filter_valid_embeddings(queries)))
        block_rows = block_rows or min(
            max(_COMPONENTS_PER_BLOCK // max(len(grid.low), 1), k), _MAX_BLOCK_ROWS
        )
        n_blocks = {
            "index_block": max(math.ceil(self.n_rows / block_rows), 1),
            "query_block": max(math.ceil(valid_queries.count() / block_rows), 1),
        }

        def group_by_block_pair(
            df: DataFrame, block_column: str, other_block_column: str
        ) -> GroupedData:
            block_id = pmod(xxhash64("serial"), lit(n_blocks[block_column])).cast("int")
            other_block_ids = explode(
                sequence(lit(0), lit(n_blocks[other_block_column] - 1))
            )
            replicated = df.select(
                "*",
                block_id.alias(block_column),
                other_block_ids.alias(other_block_column),
            )
            return replicated.repartition(
                get_shuffle_partitions(df.sparkSession), *n_blocks
            ).groupBy(*n_blocks)

        element_types = [
            df.schema["embedding"].dataType.elementType
            for df in (valid_queries, self.rows)
        ]
        is_integral = all(
            isinstance(element_type, IntegralType) for element_type in element_types
        )
        score_type, dtype = (
            ("bigint", np.int64) if is_integral else ("double", np.float64)
        )

        def search_block_pair(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
            return _search_block(query_rows, index_rows, grid, k, skip_own_id, dtype)

        block_pairs = group_by_block_pair(
            valid_queries, "query_block", "index_block"
        ).cogroup(group_by_block_pair(self.rows, "index_block", "query_block"))
        local_top_k = block_pairs.applyInArrow(
            search_block_pair,
            f"serial bigint, query_id bigint, vec_id bigint, score {score_type}",
        )
        rank = row_number().over(
            Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
        )
        return local_top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    return df.where(col("vec_id").isNotNull() & is_finite("embedding"))


def _search_block(
    queries: pa.Table,
    block: pa.Table,
    grid: QuantizationGrid,
    k: int,
    skip_own_id: bool,
    dtype: type,
) -> pa.Table:
    n_dims = len(grid.low)
    ids = block["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    vectors, query_vectors = (
        to_dense_matrix(table["embedding"], n_dims).astype(dtype)
        for table in (block, queries)
    )
    centres = grid.centres(
        flatten_binary(block["cells"].combine_chunks())[0].reshape(len(block), n_dims)
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))]
    for start in range(0, len(queries) if len(block) else 0, _QUERIES_PER_SCAN):
        query_slice = slice(start, start + _QUERIES_PER_SCAN)
        query_batch = query_vectors[query_slice].astype(np.float64)
        estimates = query_batch @ centres.T
        error_bounds = grid.slack(query_batch)
        if skip_own_id:
            estimates[query_ids[query_slice, None] == ids] = -np.inf
        for query_idx, (estimate, error_bound) in enumerate(
            zip(estimates, error_bounds), start
        ):
            # At least k vectors reach this score, so any vector whose upper bound is below it can be pruned.
            threshold = (
                np.partition(estimate, -k)[-k] - error_bound
                if len(block) > k
                else -np.inf
            )
            candidates = np.flatnonzero(
                (estimate + error_bound >= threshold) & (estimate > -np.inf)
            )
            top_k, scores = _rerank_candidates(
                query_vectors[query_idx],
                vectors,
                ids,
                candidates,
                estimate[candidates] + error_bound,
                k,
            )
            results.append((np.full(len(top_k), query_idx), ids[top_k], scores))
    rows, match_ids, scores = map(np.concatenate, zip(*results))
    columns = [queries["serial"].take(rows), query_ids[rows], match_ids, scores]
    return pa.table(columns, ["serial", "query_id", "vec_id", "score"])


def _rerank_candidates(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact scores in doubling batches, highest upper bound first, until no candidate can enter the top k."""
    order = np.argsort(-upper_bounds)
    top_k = candidates[:0]
    scores = np.empty(0, query.dtype)
    n_scored = 0
    while n_scored < len(order) and (
        len(top_k) < k or upper_bounds[order[n_scored]] >= scores[-1]
    ):
        batch = candidates[order[n_scored : max(2 * n_scored, k)]]
        top_k = np.append(top_k, batch)
        scores = np.append(scores, (vectors[batch] * query).sum(axis=1))
        ranking = np.lexsort((ids[top_k], -scores))[:k]
        top_k = top_k[ranking]
        scores = scores[ranking]
        n_scored = n_scored + len(batch)
    return top_k, scores
