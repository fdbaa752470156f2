"""Label prediction from a sparse table of weights.

Naive Bayes and forests share the same scoring logic. Each row is encoded as sparse key-value pairs
representing its features or the leaves it reaches. A label's score is the dot product of those values
and the label's weights. Only labels with a weight for at least one of the row's keys are candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    expr,
    lit,
    map_from_entries,
)
from pyspark.sql.types import StructType

from pigeonhole.execution import (
    MAX_BROADCAST_BYTES,
    skew_aware_join,
    add_row_numbers,
    salted_join,
    share,
    sharing,
)
from pigeonhole.functions.sparse import SparseMatrix, SparseRows, split_vector_batches
from pigeonhole.sources.storage import materialize, scratch_tables

# Scores within this tolerance of the maximum are tied. Ties go to the lowest label.
TIE_TOLERANCE = 1e-9
# Maximum size of the model weights that one Python worker holds at a time.
MAX_BROADCAST_MODEL_BYTES = MAX_BROADCAST_BYTES
_INPUT_COLUMNS = ["held_out", "indices", "weights"]
_PREDICTION_KEY = ["row_id", "config_no"]

# Takes a fit ID and the rows to score, and yields the encoded rows for each configuration in order.
Encoder = Callable[[int, SparseRows], Iterator[SparseRows]]


class ProbabilityOutput(Enum):
    """Which label probabilities to include with each prediction."""

    NONE = auto()
    OWN_LABEL = auto()
    ALL_LABELS = auto()


@dataclass(frozen=True)
class Scorer:
    """Scores rows against ``weights``, which has ``n_weights`` rows of ``key``, ``label`` and one column per channel.

    Configuration ``i`` takes its weights from channel ``channels[i]``. Scores are probabilities, or unnormalized
    log probabilities if ``in_logs`` is set. ``prepare`` optionally transforms the vectors before encoding.
    """

    weights: DataFrame
    n_weights: int
    channels: Sequence[int]
    encode: Encoder
    in_logs: bool
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def predict(
        self, rows: DataFrame, output_mode: ProbabilityOutput = ProbabilityOutput.NONE
    ) -> DataFrame:
        """Replace ``held_out`` and the vector columns with ``config_no``, ``prediction`` and ``probability``.

        Any ``output_mode`` other than ``NONE`` adds a ``probabilities`` map for the requested candidate labels.
        Small models are broadcast. Larger models are applied in parts, which requires ``row_id`` to be unique.
        """
        rows = self.prepare(rows) if self.prepare else rows
        if self.n_weights <= self._weights_per_broadcast:
            predictions = self._predict_in_place(rows, output_mode)
        else:
            predictions = self._predict_in_parts(materialize(rows), output_mode)
        return (
            predictions.drop("probabilities")
            if output_mode is ProbabilityOutput.NONE
            else predictions
        )

    @property
    def _weights_per_broadcast(self) -> int:
        return MAX_BROADCAST_MODEL_BYTES // (8 * len(self.weights.columns))

    @cached_property
    def _shared(self) -> Broadcast:
        """The broadcast weights. Spark releases them once the model and its lazy predictions are garbage collected."""
        return share(self.weights.sparkSession, _matrices(self.weights.toArrow()))

    def _predict_in_place(
        self, rows: DataFrame, output_mode: ProbabilityOutput
    ) -> DataFrame:
        broadcast_model = self._shared
        channels = self.channels
        encode = self.encode
        in_logs = self.in_logs

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels, matrices = broadcast_model.value
            for passthrough, config_no, encoded in _encode_batches(batches, encode):
                encoded, inverse_idx = (
                    _deduplicate_inputs(encoded)
                    if output_mode is ProbabilityOutput.NONE
                    else (encoded, slice(None))
                )
                prediction, probability = np.full((2, encoded.n_rows), np.nan)
                prob_chunks = [(np.empty(0, int), np.empty(0), np.empty(0))]
                for row_slice, scores in matrices[channels[config_no]].products(
                    encoded
                ):
                    best_idx, label_probs = _winners(scores, in_logs)
                    probability[row_slice] = label_probs[
                        np.arange(len(scores)), best_idx
                    ]
                    prediction[row_slice] = np.where(
                        np.isnan(probability[row_slice]), np.nan, labels[best_idx]
                    )
                    row, column = np.nonzero(
                        _probability_output_mask(
                            output_mode, scores, labels, passthrough[row_slice]
                        )
                    )
                    prob_chunks.append(
                        (
                            row + row_slice.start,
                            labels[column],
                            label_probs[row, column],
                        )
                    )
                row, *entries = map(np.concatenate, zip(*prob_chunks))
                result_cols = {
                    "config_no": np.full(len(passthrough), config_no, np.int32),
                    "prediction": pa.array(prediction[inverse_idx], from_pandas=True),
                    "probability": pa.array(probability[inverse_idx], from_pandas=True),
                    "probabilities": pa.MapArray.from_arrays(
                        row.searchsorted(np.arange(len(passthrough) + 1)), *entries
                    ),
                }
                yield pa.record_batch(
                    dict(zip(passthrough.schema.names, passthrough.columns))
                    | result_cols
                )

        result_ddl = "config_no int, prediction double, probability double, probabilities map<double, double>"
        return rows.mapInArrow(
            score_batches, _extend_schema(rows.drop(*_INPUT_COLUMNS), result_ddl)
        )

    def _predict_in_parts(
        self, rows: DataFrame, output_mode: ProbabilityOutput
    ) -> DataFrame:
        """Select each row's best candidate label by ``score``, weighting the softmax denominator by ``mass``."""
        inputs = rows.select(
            "row_id",
            *_INPUT_COLUMNS,
            *(["label"] if output_mode is ProbabilityOutput.OWN_LABEL else []),
        )
        max_weights_per_label = (
            self.weights.groupBy("label").count().agg(F.max("count")).first()[0]
        )
        # A label is never split across blocks, so each block needs headroom for the largest one.
        if max_weights_per_label <= 0.75 * self._weights_per_broadcast:
            candidates = self._nominate_by_blocks(
                inputs, output_mode, self._weights_per_broadcast - max_weights_per_label
            )
        else:
            candidates = self._nominate_by_join(inputs, output_mode)
        window = Window.partitionBy(*_PREDICTION_KEY)
        score = col("score")
        with_gaps = candidates.withColumn("behind", F.max(score).over(window) - score)
        exp_score = exp(-col("behind"))
        with_probs = with_gaps.withColumn(
            "share",
            (
                exp_score / F.sum(col("mass") * exp_score).over(window)
                if self.in_logs
                else score
            ),
        )
        best_candidates = with_probs.groupBy(*_PREDICTION_KEY).agg(
            expr(
                f"min(struct(candidate, share)) FILTER (WHERE behind <= {TIE_TOLERANCE}) AS best"
            ),
            expr(
                "sort_array(collect_list(struct(candidate, share)) FILTER (WHERE is_listed)) AS listed"
            ),
        )
        row_configs = rows.drop(*_INPUT_COLUMNS).withColumn(
            "config_no", explode(lit(list(range(len(self.channels)))))
        )
        return row_configs.join(best_candidates, _PREDICTION_KEY, "left").select(
            *row_configs.columns,
            col("best.candidate").alias("prediction"),
            col("best.share").alias("probability"),
            coalesce(map_from_entries("listed"), create_map()).alias("probabilities"),
        )

    def _nominate_by_blocks(
        self, rows: DataFrame, output_mode: ProbabilityOutput, weights_per_block: int
    ) -> DataFrame:
        """Generate candidates by broadcasting one block of whole labels at a time, without shuffling the rows."""
        spark, candidate_dfs = rows.sparkSession, []
        with scratch_tables(spark) as store:
            numbered = store(
                add_row_numbers(self.weights, [asc("label"), asc("key")], "place")
            )
            label_blocks = store(
                numbered.groupBy("label").agg(
                    expr(f"min(place) div {weights_per_block} AS block")
                )
            )
            weights_with_block = store(
                skew_aware_join(numbered, label_blocks, ["label"])
            )
            for (block,) in label_blocks.select("block").distinct().collect():
                weights = weights_with_block.where(col("block") == block).select(
                    *self.weights.columns
                )
                with sharing(spark, _matrices(weights.toArrow())) as broadcast_block:
                    candidate_dfs.append(
                        materialize(self._nominate(rows, output_mode, broadcast_block))
                    )
        return reduce(DataFrame.union, candidate_dfs)

    def _nominate(
        self,
        rows: DataFrame,
        output_mode: ProbabilityOutput,
        broadcast_block: Broadcast,
    ) -> DataFrame:
        channels, encode = self.channels, self.encode
        result_ddl = "config_no int, candidate double, score double, mass double, is_listed boolean"
        schema = _extend_schema(rows.select("row_id"), result_ddl)

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            labels, matrices = broadcast_block.value
            for passthrough, config_no, encoded in _encode_batches(batches, encode):
                for row_slice, scores in matrices[channels[config_no]].products(
                    encoded
                ):
                    is_listed = _probability_output_mask(
                        output_mode, scores, labels, passthrough[row_slice]
                    )
                    row, column, mass = _select_candidates(scores, is_listed)
                    key_cols = passthrough["row_id"][row_slice].take(row), np.full(
                        len(row), config_no, np.int32
                    )
                    candidate_cols = (
                        labels[column],
                        scores[row, column],
                        mass,
                        is_listed[row, column],
                    )
                    yield pa.record_batch([*key_cols, *candidate_cols], schema.names)

        return rows.mapInArrow(generate_candidates, schema)

    def _nominate_by_join(
        self, rows: DataFrame, output_mode: ProbabilityOutput
    ) -> DataFrame:
        """Generate candidates by joining encoded rows to weights on key, when a single label is too large to broadcast."""
        encode = self.encode

        def encode_and_explode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for passthrough, config_no, encoded in _encode_batches(batches, encode):
                config_numbers = np.full(len(encoded.row), config_no, np.int32)
                columns = [
                    *passthrough.take(encoded.row).columns,
                    config_numbers,
                    encoded.column,
                    encoded.value,
                ]
                yield pa.record_batch(
                    columns, [*passthrough.schema.names, "config_no", "key", "value"]
                )

        passthrough_df = rows.drop(*_INPUT_COLUMNS)
        encoded_df = rows.mapInArrow(
            encode_and_explode,
            _extend_schema(passthrough_df, "config_no int, key bigint, value double"),
        )
        weight = array(
            *(self.weights.columns[2 + channel] for channel in self.channels)
        )[col("config_no")]
        joined = salted_join(
            encoded_df, self.weights.withColumnRenamed("label", "candidate"), ["key"]
        )
        score = F.sum(col("value") * weight).alias("score")
        is_listed: Column = lit(output_mode is ProbabilityOutput.ALL_LABELS)
        if output_mode is ProbabilityOutput.OWN_LABEL:
            is_listed = col("candidate") == col("label")
        scores = joined.groupBy(*passthrough_df.columns, "config_no", "candidate").agg(
            score
        )
        return scores.withColumns({"mass": lit(1.0), "is_listed": is_listed})


def _matrices(weights: pa.Table) -> tuple[np.ndarray, list[SparseMatrix]]:
    """Return the labels in ascending order and one key-by-label weight matrix per channel."""
    key, label, *channels = (column.to_numpy() for column in weights.columns)
    labels = np.unique(label)
    return labels, SparseMatrix.alike(
        key, labels.searchsorted(label), len(labels), channels
    )


def _extend_schema(rows: DataFrame, columns: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(columns)])


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encode: Encoder
) -> Iterator[tuple[pa.RecordBatch, int, SparseRows]]:
    """Yield the passthrough columns, configuration number and encoded rows for each batch, fit and configuration."""
    for batch in split_vector_batches(batches):
        held_out = batch["held_out"].to_numpy()
        for fit in np.unique(held_out):
            fit_batch = batch.filter(held_out == fit)
            for config_no, encoded in enumerate(
                encode(int(fit), SparseRows.of(fit_batch))
            ):
                yield fit_batch.drop_columns(_INPUT_COLUMNS), config_no, encoded


def _deduplicate_inputs(encoded: SparseRows) -> tuple[SparseRows, np.ndarray | slice]:
    """Return the rows to score and an inverse index that maps their scores back to the input rows.

    Rows are deduplicated only if each consists of a single key with value 1, such as a tree leaf.
    """
    if (
        not np.array_equal(encoded.row, np.arange(encoded.n_rows))
        or (encoded.value != 1).any()
    ):
        return encoded, slice(None)
    keys, inverse_idx = np.unique(encoded.column, return_inverse=True)
    return (
        SparseRows(len(keys), np.arange(len(keys)), keys, np.ones(len(keys))),
        inverse_idx,
    )


def _probability_output_mask(
    output_mode: ProbabilityOutput,
    scores: np.ndarray,
    labels: np.ndarray,
    rows: pa.RecordBatch,
) -> np.ndarray:
    if output_mode is ProbabilityOutput.OWN_LABEL:
        return (scores > -np.inf) & (
            rows["label"].to_numpy(zero_copy_only=False)[:, None] == labels
        )
    return (
        scores > -np.inf
        if output_mode is ProbabilityOutput.ALL_LABELS
        else np.zeros(scores.shape, bool)
    )


def _winners(scores: np.ndarray, in_logs: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's best label and all probabilities, which are NaN for rows with no candidates."""
    with np.errstate(invalid="ignore"):
        score_gaps = scores.max(axis=1, keepdims=True) - scores
    best_idx = np.argmax(score_gaps <= TIE_TOLERANCE, axis=1)
    if not in_logs:
        return best_idx, np.where(np.isnan(score_gaps), np.nan, scores)
    exp_scores = np.exp(-score_gaps)
    return best_idx, exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _select_candidates(
    scores: np.ndarray, is_listed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and softmax masses of the candidates to keep.

    A candidate is kept if ``is_listed`` flags it, or if it ties with the row maximum and outscores all lower labels.
    The mass is the row's sum of exp(score - max) at its first maximum, and 0 elsewhere.
    """
    max_score = scores.max(axis=1, keepdims=True)
    preceding_max = np.insert(
        np.maximum.accumulate(scores, axis=1)[:, :-1], 0, -np.inf, axis=1
    )
    row, column = np.nonzero(
        is_listed | (scores >= max_score - TIE_TOLERANCE) & (scores > preceding_max)
    )
    with np.errstate(invalid="ignore"):
        mass = np.exp(scores - max_score).sum(axis=1)
    return row, column, mass[row] * (column == scores.argmax(axis=1)[row])
