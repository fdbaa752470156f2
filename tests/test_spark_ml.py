"""Tests for parity with Spark ML's built-in stages and for custom pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel, classification, feature
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.stat import ChiSquareTest
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from pigeonhole.operators.classifier import Trainer
from pigeonhole.operators.configs import DecisionTree, Grid, NaiveBayes, RandomForest
from pigeonhole.operators.folds import Folds
from pigeonhole.operators.metrics import accuracy
from pigeonhole.operators.selection import chi_square_tests, select_features
from pigeonhole.operators.spark_ml import (
    ProjectAndCache,
    SparseChiSquareSelector,
    as_ml_vectors,
    build_spark_ml_pipeline,
)
from pigeonhole.operators.training_set import TrainingSet
from pigeonhole.operators.tuning import GridSearchResult
from pigeonhole.plans.experiment import Experiment
from pigeonhole.plans.inputs import read_labelled_vectors
from tests.support import create_df

OIL = 73171
CORN = 94043
WHEAT = 249711
PRICE = 201386


@pytest.fixture(scope="module")
def documents(spark, generated_dir):
    df = spark.read.parquet(f"{generated_dir}/sf0.001/documents.parquet")
    return df.selectExpr(
        "doc_id AS row_id", "doc_id", "'training' AS split", "lang AS category", "text"
    )


@pytest.fixture(scope="module")
def vectors(documents, tmp_path_factory):
    return Experiment(documents, str(tmp_path_factory.mktemp("experiment"))).vectors


def test_features_are_ranked_by_p_value_not_statistic(spark, tmp_path):
    texts = [
        "wheat wheat corn",
        "the wheat price",
        "corn price",
        "oil oil price",
        "oil barrel",
        "tariff price",
    ]
    categories = ["grain"] * 3 + ["crude"] * 2 + ["trade"]
    rows = [(i, i, "training", *pair) for i, pair in enumerate(zip(categories, texts))]
    schema = "row_id int, doc_id int, split string, category string, text string"
    training_set = TrainingSet.count(
        Experiment(create_df(spark, rows, schema), str(tmp_path)).vectors
    )
    actual = {
        row.feature: (row.statistic, row.dof, np.exp(row.log_p))
        for row in chi_square_tests(training_set).collect()
    }
    expected = {
        OIL: (6, 4, 0.199148),
        CORN: (3, 2, 0.223130),
        WHEAT: (3, 4, 0.557825),
        PRICE: (0.75, 2, 0.687289),
    }
    assert actual == {
        bucket: pytest.approx(values, abs=1e-6) for bucket, values in expected.items()
    }
    assert [
        row.feature
        for row in select_features(training_set, 6).orderBy("rank").collect()
    ] == [*expected, 0, 1]


def test_featurizer_matches_spark_ml_pipeline(documents, vectors):
    stages = [
        feature.StringIndexer(inputCol="category", outputCol="label"),
        feature.Tokenizer(inputCol="text", outputCol="all"),
        feature.StopWordsRemover(inputCol="all", outputCol="kept", locale="en_US"),
        feature.HashingTF(inputCol="kept", outputCol="counts"),
        feature.IDF(inputCol="counts", outputCol="features", minDocFreq=2),
    ]
    expected_rows = (
        Pipeline(stages=stages)
        .fit(documents)
        .transform(documents)
        .orderBy("row_id")
        .collect()
    )
    for actual, expected in zip(
        as_ml_vectors(vectors).orderBy("row_id").collect(), expected_rows, strict=True
    ):
        assert actual.label == expected.label
        assert np.array_equal(actual.features.indices, expected.features.indices)
        assert np.allclose(actual.features.values, expected.features.values, rtol=1e-12)


def test_chi_square_matches_spark_ml(vectors):
    actual = (
        chi_square_tests(TrainingSet.count(vectors))
        .where("feature < 10000")
        .orderBy("feature")
        .collect()
    )
    slicer = feature.VectorSlicer(
        inputCol="features", outputCol="sliced", indices=[row.feature for row in actual]
    )
    expected = ChiSquareTest.test(
        slicer.transform(as_ml_vectors(vectors)), "sliced", "label"
    ).first()
    assert [row.dof for row in actual] == expected.degreesOfFreedom
    assert np.allclose(
        [row.statistic for row in actual], expected.statistics, rtol=1e-10
    )
    assert np.allclose(
        np.exp([row.log_p for row in actual]), expected.pValues, atol=1e-12
    )


def test_grid_search_matches_spark_ml_cross_validator(vectors, tmp_path):
    grid = Grid(NaiveBayes(num_features=12), {"smoothing": [20.0, 0.5]}, Folds(2))
    folds_df = grid.folds.assign(vectors)
    search = GridSearchResult.run(folds_df, grid)

    cache = ProjectAndCache(inputCols=["selected", "label"])
    estimator = classification.NaiveBayes()
    selector = SparseChiSquareSelector(
        featuresCol="tfidf", outputCol="selected", numTopFeatures=12
    )
    scaler = feature.MinMaxScaler(inputCol="selected", outputCol="features")
    cv_model = CrossValidator(
        estimator=Pipeline(stages=[selector, cache, scaler, estimator]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.smoothing, grid.settings["smoothing"])
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        foldCol="fold",
    ).fit(as_ml_vectors(folds_df, "tfidf"))
    cache.release()

    mean_accuracies = dict(search.scores.select("config_no", "mean_accuracy").collect())
    assert [mean_accuracies[0], mean_accuracies[1]] == pytest.approx(
        cv_model.avgMetrics
    )
    assert mean_accuracies[0] != mean_accuracies[1]
    cv_model.bestModel.save(f"{tmp_path}/model")
    assert PipelineModel.load(f"{tmp_path}/model").stages[1].getInputCols() == [
        "selected",
        "label",
    ]


@pytest.mark.parametrize(
    "configs",
    [[DecisionTree()], [RandomForest(seed=s) for s in range(6)]],
    ids=["DT", "RF"],
)
def test_tree_accuracy_is_comparable_to_spark_ml(spark, generated_dir, configs):
    """Compare mean accuracy, since forest accuracy on this dataset varies by about 0.02 across seeds."""
    train_df, test_df = (
        read_labelled_vectors(spark, f"{generated_dir}/sf0.01", split)
        for split in ("training", "test")
    )
    actual = (
        accuracy(Trainer.prepare(train_df, configs).fit(configs).predict(test_df))
        .first()
        .accuracy
    )

    stages = [
        build_spark_ml_pipeline(config, "tfidf").getStages() for config in configs
    ]
    preprocessor = Pipeline(stages=stages[0][:-1]).fit(as_ml_vectors(train_df, "tfidf"))
    train_df, test_df = (
        preprocessor.transform(as_ml_vectors(df, "tfidf")) for df in (train_df, test_df)
    )
    baseline = np.mean(
        [
            accuracy(estimator.fit(train_df).transform(test_df)).first().accuracy
            for *_, estimator in stages
        ]
    )
    assert actual > baseline - 0.025 > 0.3
