"""Tests for connected components that span partitions and cannot be resolved within a single task."""

import random

from pigeonhole import execution
from pigeonhole.llm.components import connected_components
from tests.support import create_df, session_settings


def test_finds_long_path_star_and_clique_components(spark, monkeypatch):
    monkeypatch.setattr(execution, "_ROWS_PER_SALT", 40)
    path = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(500, 800)],
        (7000, 7000),
    ]
    edges += [(a, b) for a in range(2000, 2010) for b in range(2000, 2010)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = connected_components(
            create_df(spark, edges, "a bigint, b bigint")
        ).collect()
    components = range(-100, 100), [*range(500, 800), 999], range(2000, 2010)
    assert sorted(result) == [
        (node, component[0]) for component in components for node in component[1:]
    ]
