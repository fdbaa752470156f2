"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from pigeonhole.execution import salted_join
from pigeonhole.sources.storage import materialize, scratch_tables

_EDGES_PER_CONTRACTION = 1 << 19


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Add ``smallest``, each component's minimum ``value_col``, to a materialized table of distinct ``node`` ids."""
    with scratch_tables(nodes.sparkSession) as store:
        roots = connected_components(edges)
        nodes_with_roots = store(
            nodes.join(roots, "node", "left").withColumn(
                "root", coalesce("root", "node")
            )
        )
        component_stats = nodes_with_roots.groupBy("root").agg(
            F.min(value_col).alias("smallest"), count("*").alias("n_nodes")
        )
        joined = salted_join(
            nodes_with_roots,
            store(component_stats.where("n_nodes > 1")),
            ["root"],
            "left",
            n_rows="n_nodes",
        )
        return materialize(
            joined.select(
                *nodes.columns, coalesce("smallest", value_col).alias("smallest")
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each ``node`` with its ``root``, the smallest node in its component.

    Roots themselves have no row. Each iteration hooks every node to its smallest neighbour and rewires edges
    to these parents (Liu and Tarjan 2019), so path lengths halve and the edge count never grows. Tasks also
    contract edges locally, which resolves most components immediately. Iteration stops when only stars remain.
    """
    with scratch_tables(edges.sparkSession) as store:
        while True:
            oriented = edges.select(
                greatest("a", "b").alias("node"), least("a", "b").alias("lower")
            )
            rebalanced = oriented.where("node != lower").hint("rebalance", "node")
            contracted = store(
                rebalanced.mapInArrow(_contract_edges, "node bigint, lower bigint")
            )
            parents = store(_find_min_neighbours(contracted))
            if parents.where("unsettled").isEmpty():
                return materialize(parents.select("node", col("hook").alias("root")))
            edges = _rewire_edges(contracted, parents)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one, flagging non-leaf nodes as ``unsettled``."""
    endpoints = edges.unionByName(
        edges.select(col("lower").alias("node")), allowMissingColumns=True
    )
    is_non_leaf = (F.min("lower") < F.max("lower")) | (count("*") > count("lower"))
    aggregates = (
        F.min("lower").alias("hook"),
        count("*").alias("degree"),
        is_non_leaf.alias("unsettled"),
    )
    return endpoints.groupBy("node").agg(*aggregates).where("hook IS NOT NULL")


def _rewire_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Rewire each node's parent edge to its grandparent, and every other edge to the parents of both endpoints."""
    with_upper_parent = salted_join(
        edges, parents.select("node", "hook", "degree"), ["node"], n_rows="degree"
    ).drop("degree")
    lower_parents = parents.select(
        col("node").alias("lower"), col("hook").alias("lower_hook"), "degree"
    )
    with_both_parents = salted_join(
        with_upper_parent, lower_parents, ["lower"], "left", n_rows="degree"
    )
    upper_endpoint = when(col("lower") == col("hook"), col("node")).otherwise(
        col("hook")
    )
    return with_both_parents.select(
        upper_endpoint.alias("a"), coalesce("lower_hook", "lower").alias("b")
    )


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging each pair ``(a, b)``. A root is the smallest member of its set."""
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract bounded chunks of edges into star graphs with the same connectivity."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _EDGES_PER_CONTRACTION:
            yield _build_star_edges(pa.Table.from_batches(buffered))
            buffered = []
    if buffered:
        yield _build_star_edges(pa.Table.from_batches(buffered))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    roots = nodes[merge_roots(np.arange(len(nodes)), *np.split(endpoints, 2))]
    return pa.record_batch({"node": nodes, "lower": roots}).filter(nodes != roots)
