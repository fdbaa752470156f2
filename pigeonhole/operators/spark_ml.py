"""Spark ML pipeline stages for using this library's features and folds with any other estimator.

Assign folds with ``Folds.assign`` and pass ``foldCol="fold"`` to Spark's ``CrossValidator``. Its
per-fold results are then comparable with those of the built-in classifiers.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, Transformer, classification
from pyspark.ml.feature import ChiSqSelector, MinMaxScaler, VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, to_json, unwrap_udt
from pyspark.sql.types import StructType

from pigeonhole.functions.sparse import NUM_FEATURES
from pigeonhole.operators.configs import Config, NaiveBayes, RandomForest
from pigeonhole.operators.folds import DEFAULT_SEED
from pigeonhole.operators.selection import collect_selection, select_features
from pigeonhole.operators.training_set import ALL_ROWS, TrainingSet


def as_ml_vectors(vectors_df: DataFrame, output_col: str = "features") -> DataFrame:
    """Replace ``indices`` and ``weights`` with a Spark ML sparse vector column, without leaving the JVM."""
    struct_sql = f"named_struct('type', 0, 'size', {NUM_FEATURES}, 'indices', indices, 'values', weights)"
    # Spark can't cast a struct to a vector, but it can parse a vector from the struct's JSON.
    vector_json = to_json(expr(f"named_struct('vector', {struct_sql})"))
    parsed = from_json(vector_json, StructType().add("vector", VectorUDT()))
    vector_col = parsed["vector"].alias(
        output_col, metadata={"ml_attr": {"num_attrs": NUM_FEATURES}}
    )
    return vectors_df.select("*", vector_col).drop("indices", "weights")


class SparseChiSquareSelector(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Replacement for ``ChiSqSelector`` on hashed sparse vectors. The fitted model is a plain ``VectorSlicer``."""

    numTopFeatures = Param(
        Params._dummy(),
        "numTopFeatures",
        "how many features to keep",
        TypeConverters.toInt,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(numTopFeatures=50)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        vector = unwrap_udt(self.getFeaturesCol())
        projected_df = dataset.select(
            self.getLabelCol(), vector["indices"], vector["values"]
        )
        training_df = projected_df.toDF("label", "indices", "weights")
        selection = select_features(
            TrainingSet.count(training_df), self.getOrDefault(self.numTopFeatures)
        )
        selected_indices = sorted(
            collect_selection(selection)[ALL_ROWS].feature.tolist()
        )
        return VectorSlicer(
            inputCol=self.getFeaturesCol(),
            outputCol=self.getOutputCol(),
            indices=selected_indices,
        )


class ProjectAndCache(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Selects ``inputCols`` and caches the result for downstream stages until ``release`` is called."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)
        # Copies of the stage, such as those a cross-validator makes, share this list.
        self._cached: list[DataFrame] = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        projected_df = dataset.select(self.getInputCols()).persist()
        self._cached.append(projected_df)
        return projected_df

    def release(self) -> None:
        """Unpersist all DataFrames cached by this stage and its copies."""
        while self._cached:
            self._cached.pop().unpersist()


def build_spark_ml_pipeline(
    config: Config, input_col: str, use_spark_selector: bool = False
) -> Pipeline:
    """Build a pipeline of feature selector, scaler and Spark ML classifier from a configuration.

    Unlike ``Classifier``, it needs a full fit per configuration and fold, but any Spark ML user can
    load its model. ``use_spark_selector`` switches to ``ChiSqSelector``, whose smallest p-values tie at 0.
    """
    selector_cls = ChiSqSelector if use_spark_selector else SparseChiSquareSelector
    selector = selector_cls(
        numTopFeatures=config.num_features, featuresCol=input_col, outputCol="selected"
    )
    if isinstance(config, NaiveBayes):
        estimator = classification.NaiveBayes(smoothing=config.smoothing)
    else:
        params = {
            "maxDepth": config.max_depth,
            "maxBins": config.max_bins,
            "impurity": config.impurity,
        }
        if isinstance(config, RandomForest):
            estimator = classification.RandomForestClassifier(
                **params, numTrees=config.num_trees, seed=config.seed
            )
        else:
            estimator = classification.DecisionTreeClassifier(
                **params, seed=DEFAULT_SEED
            )
    return Pipeline(
        stages=[
            selector,
            MinMaxScaler(inputCol="selected", outputCol="features"),
            estimator,
        ]
    )
