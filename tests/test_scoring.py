"""Test that all scoring strategies produce the same predictions."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from pigeonhole.functions import sparse
from pigeonhole.operators import scoring
from pigeonhole.operators.classifier import Classifier, Trainer
from pigeonhole.operators.configs import DecisionTree, NaiveBayes, RandomForest
from pigeonhole.operators.folds import Folds
from pigeonhole.operators.scoring import ProbabilityOutput
from pigeonhole.plans.inputs import read_labelled_vectors
from tests.support import assert_same_rows, collect_rows, create_vectors_df


@pytest.mark.parametrize(
    "configs",
    [
        [NaiveBayes(0.5, 20), NaiveBayes(1.5, 200)],
        [RandomForest(max_depth=3, num_trees=4, num_features=40)],
    ],
    ids=["naive bayes", "forest"],
)
@pytest.mark.parametrize(
    "listing", [ProbabilityOutput.OWN_LABEL, ProbabilityOutput.ALL_LABELS]
)
def test_predictions_match_when_model_exceeds_dense_or_broadcast_limit(
    spark, odd_dir, monkeypatch, configs, listing
):
    df = Folds().members(read_labelled_vectors(spark, odd_dir))
    model = Trainer.prepare(df, configs, range(10)).fit(configs)

    def collect_predictions():
        predictions_df = Classifier(model.saved).predict_out_of_fold(df, listing)
        return collect_rows(
            predictions_df.selectExpr(
                "* EXCEPT (probabilities)", "explode_outer(probabilities)"
            )
        )

    expected = collect_predictions()
    weights = model._scorer.weights
    monkeypatch.setattr(sparse, "MAX_DENSE_CELLS", 0)
    assert_same_rows(collect_predictions(), expected)

    block_sizes = []
    original_matrices = scoring._matrices
    limit = weights.count() * 3 // 4
    monkeypatch.setattr(
        scoring,
        "_matrices",
        lambda block: block_sizes.append(len(block)) or original_matrices(block),
    )
    monkeypatch.setattr(
        scoring, "MAX_BROADCAST_MODEL_BYTES", limit * 8 * len(weights.columns)
    )
    assert_same_rows(collect_predictions(), expected)
    # Each weight is broadcast once, regardless of the number of input rows.
    assert sum(block_sizes) == weights.count() and max(block_sizes) <= limit

    monkeypatch.setattr(scoring, "MAX_BROADCAST_MODEL_BYTES", 0)
    assert_same_rows(collect_predictions(), expected)


@pytest.mark.parametrize(
    "limit", [1 << 20, 200, 0], ids=["whole", "in blocks", "joined"]
)
def test_ties_are_broken_by_lowest_label(spark, monkeypatch, limit):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_MODEL_BYTES", limit)
    tied_df = create_vectors_df(
        spark,
        [{"label": label, "vector": {1: w}} for label in (9, 3, 5, 4) for w in (1, 2)],
    )
    actual = (
        Classifier.fit(tied_df, NaiveBayes(num_features=3)).predict(tied_df).collect()
    )
    assert [(row.prediction, row.probability) for row in actual] == [
        (3, pytest.approx(0.25))
    ] * 8


@pytest.mark.parametrize(
    "config",
    [NaiveBayes(), DecisionTree(), RandomForest()],
    ids=lambda config: config.name,
)
def test_fold_with_empty_training_set_has_null_predictions(spark, config):
    df = create_vectors_df(
        spark, [{"label": label, "vector": {label: 1}, "fold": 1} for label in (0, 1)]
    )
    model = Trainer.prepare(df, [config], [0, 1]).fit([config])
    assert [row.prediction for row in model.predict_out_of_fold(df).collect()] == [
        None,
        None,
    ]
    with pytest.raises(ValueError, match="only fold models"):
        model.predict(df)
    with pytest.raises(PySparkException, match="No model holds out fold 2"):
        model.predict_out_of_fold(df.withColumn("fold", df.fold + 1)).collect()


def test_long_vectors_are_scored_in_bounded_batches():
    n_rows, length = 2000, 1500
    row, column = np.divmod(np.arange(n_rows * length), length)
    vectors = sparse.SparseRows(n_rows, row, column, row + 1.0)
    columns = [
        np.arange(n_rows),
        np.zeros(n_rows, int),
        *vectors.lists(vectors.column, vectors.value),
    ]
    batch = pa.record_batch(columns, ["row_id", "held_out", "indices", "weights"])
    seen_ids = []
    for passthrough, _, encoded in scoring._encode_batches(
        iter([batch]), lambda _, rows: [rows]
    ):
        assert len(encoded.row) < 600_000
        assert np.array_equal(
            encoded.value, passthrough["row_id"].to_numpy().repeat(length) + 1
        )
        seen_ids += passthrough["row_id"].to_pylist()
    assert seen_ids == list(range(n_rows))


def test_rows_in_same_tree_leaf_are_scored_once(spark, monkeypatch):
    records = [
        {"label": i % 4 if i % 5 else 9, "vector": {i % 4: 1}} for i in range(400)
    ]
    df = create_vectors_df(spark, records).coalesce(1)
    model = Classifier.fit(df, DecisionTree(max_depth=3, num_features=4))
    n_scored = spark.sparkContext.accumulator(0)
    original_winners = scoring._winners
    monkeypatch.setattr(
        scoring,
        "_winners",
        lambda *args: n_scored.add(len(args[0])) or original_winners(*args),
    )
    actual = {
        row.row_id: (row.prediction, row.probability)
        for row in model.predict(df).collect()
    }
    assert actual == {i: (i % 4, 0.8) for i in range(400)}
    assert n_scored.value == 4
