"""Tests for the invariants of k-fold assignment and splitting."""

import math

import pytest

from pigeonhole.operators.folds import Folds
from pigeonhole.plans import models
from tests.support import create_vectors_df


@pytest.mark.parametrize(
    "ids", ["id", "id * 10", "id * 10 + 3", "-id", "id + 4611686018427387904"]
)
def test_folds_are_balanced_regardless_of_id_pattern(spark, ids):
    sizes = dict(
        Folds()
        .assign(spark.range(20_000).selectExpr(f"{ids} AS doc_id"))
        .groupBy("fold")
        .count()
        .collect()
    )
    assert sorted(sizes) == list(range(10))
    assert all(abs(size - 2000) <= 4 * math.sqrt(2000) for size in sizes.values())


def test_fold_assignment_depends_only_on_id_and_seed(spark):
    ids = spark.range(5000).toDF("doc_id")
    folds = dict(Folds().assign(ids).collect())
    assert (
        set(
            Folds()
            .assign(ids.union(ids).where("doc_id > 100").repartition(7))
            .collect()
        )
        <= folds.items()
    )
    n_unchanged_across_seeds = len(
        folds.items() & set(Folds(seed=1).assign(ids).collect())
    )
    assert n_unchanged_across_seeds == pytest.approx(500, abs=100)


def test_predefined_fold_splits_are_disjoint_complete_and_omit_fold_column(
    spark, tmp_path
):
    folds = Folds(3)
    vectors = create_vectors_df(
        spark,
        [{"label": 0, "vector": {}, "fold": fold} for fold in (0, 2, 2, None, 3, -1)],
    )
    splits = folds.sets(models.write_partitioned_by_fold(vectors, str(tmp_path), folds))
    assert all("fold" not in df.columns for split in splits for df in split)
    ids = [
        tuple({row.row_id for row in df.collect()} for df in split) for split in splits
    ]
    assert ids == [({1, 2}, {0}), ({0, 1, 2}, set()), ({0}, {1, 2})]
    assert {
        row.row_id for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    } == {3, 4, 5}
