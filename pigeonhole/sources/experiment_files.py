"""The prediction files in an experiment's folder: ``holdout/classifier=NB`` and ``folds/classifier=NB/fold=0``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pigeonhole.sources.prediction_csv import read_predictions, write_predictions
from pigeonhole.sources.storage import iter_data_files, list_names

_STAGE_COLUMN_TYPES = {
    "holdout": dict(
        row_id="string", category="string", label="double", prediction="double"
    ),
    "folds": dict(
        row_id="string",
        doc_id="string",
        category="string",
        label="double",
        fold="int",
        prediction="double",
    ),
}


def write_stage(
    predictions: DataFrame, folder: str, stage: str, classifier: str
) -> DataFrame:
    """Overwrite one classifier's ``holdout`` or ``folds`` predictions, and read them back."""
    path = f"{folder}/{stage}/classifier={classifier}"
    return write_predictions(
        predictions.select(*_STAGE_COLUMN_TYPES[stage]),
        path,
        ["fold"] if stage == "folds" else [],
    )


def has_stage(spark: SparkSession, folder: str, stage: str) -> bool:
    """Return whether the folder contains any prediction files for the stage."""
    partition_dirs = [
        name
        for name in list_names(spark, f"{folder}/{stage}")
        if name.startswith("classifier=")
    ]
    return any(
        any(iter_data_files(spark, f"{folder}/{stage}/{name}"))
        for name in partition_dirs
    )


def read_stage(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Read all classifiers' predictions for a stage. IDs are read as strings regardless of their original type."""
    column_types = {"classifier": "string", **_STAGE_COLUMN_TYPES[stage]}
    if not has_stage(spark, folder, stage):
        return spark.range(0).selectExpr(
            *(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in column_types.items()
            )
        )
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )
    return read_predictions(spark, f"{folder}/{stage}", schema)
