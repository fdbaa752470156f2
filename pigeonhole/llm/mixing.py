"""Curriculum data mixing: order documents so that the source mixture changes during training.

Training progress runs from position 0 to 1, and each source has a weight at every position. The integral
of that weight determines the source's total word count and its cumulative word count at any position.
Each document's position is found by inverting this cumulative function.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pigeonhole.execution import skew_aware_join, repartition_if_small
from pigeonhole.llm.documents import (
    DOC_KEY,
    key_columns,
    deduplicate_by_key,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from pigeonhole.llm.prefix_sums import with_prefix_sums, with_serial_id
from pigeonhole.sources.storage import materialize, scratch_tables

# Takes a DataFrame with one row per `source` and adds `weights`: non-negative weights at evenly spaced
# positions (knots) from 0 to 1. Weights are linearly interpolated between knots; a single weight is constant.
Schedule = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named_schedule(
    weights: Mapping[str | None, Sequence[float]],
    default_weights: Sequence[float] = (0.0,),
) -> Schedule:
    """Build a schedule that looks up weights by source name. The ``None`` key matches a null source."""

    def to_array(values: Sequence[float]) -> Column:
        return lit([float(value) for value in values])

    cases = [
        when(col("source").eqNullSafe(name), to_array(values))
        for name, values in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weights", coalesce(*cases, to_array(default_weights))
    )


def cyclic_schedule(weight_cycle: Sequence[Sequence[float]]) -> Schedule:
    """Build a schedule that assigns weights round-robin to sources sorted by code point, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight_arrays = array(
        *[lit([float(value) for value in values]) for values in weight_cycle]
    )
    return lambda sources: sources.withColumn(
        "weights", get(weight_arrays, source_idx % len(weight_cycle))
    )


def plan_curriculum(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to their mean weights.
    Each source is capped at ``max_epochs`` epochs, and any excess is redistributed to the others. Each source is
    shuffled using ``seed`` and read cyclically up to the document boundary nearest its target.

    Returns one row per input row: ``doc_id``, ``size`` (in words), ``source``, ``source_size``, the source's
    ``target``, ``taken`` (words sampled), ``positions`` (one per occurrence), and the ``DOC_KEY`` columns.

    A null source is treated as its own source. Null and blank texts have no words and are never sampled, and
    long texts are never truncated. Duplicate rows and rows with a null id each count as a document. Other
    columns are ignored. Empty input returns an empty result.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be positive."
        )
    n_words = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint").alias("size")
    )
    projected = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), col("source").cast("string"), "text")
    )
    word_counts = projected.select(
        "doc_id", "source", _source_key(), n_words, *key_columns()
    )
    with scratch_tables(docs.sparkSession) as store:
        doc_sizes = store(
            with_serial_id(
                word_counts.withColumn("draw", xxhash64(lit(seed), *DOC_KEY))
            )
        )
        source_sizes = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = materialize(_with_targets(schedule(source_sizes), budget, max_epochs))
        doc_offsets = with_prefix_sums(
            doc_sizes,
            ["source_key", "draw", *DOC_KEY, "serial"],
            words_before=col("size"),
        )

    def compute_midpoint(epoch: Column) -> Column:
        """Return the source's cumulative word count at the document's midpoint in the given epoch."""
        return (
            epoch * col("source_size")
            + col("words_before")
            - col("source_start")
            + col("size") / 2
        )

    midpoints = transform(sequence(lit(0), lit(max_epochs - 1)), compute_midpoint)
    sampled_midpoints = F.filter(
        midpoints, lambda words: (words < col("target")) & (col("size") > 0)
    )
    plan = skew_aware_join(doc_offsets, sources, ["source_key"]).withColumn(
        "positions", transform(sampled_midpoints, _training_position)
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words,
        "positions",
        *DOC_KEY,
    )


def order_for_training(
    docs: DataFrame, plan: DataFrame, position_column: str | None = "position"
) -> DataFrame:
    """Return one row per document and planned position, globally sorted by position.

    The position is written to ``position_column``, overwriting any existing column, or omitted if that is None.
    Rows with the same id, text and source all take their other columns from a single one of those rows.
    """
    join_keys = [*DOC_KEY, "source_key"]
    positions = plan.select(
        *DOC_KEY, _source_key(), explode("positions").alias("position")
    )
    ordered = (
        deduplicate_by_key(wrap_rows(docs, *key_columns(), _source_key()), join_keys)
        .join(positions, join_keys)
        .orderBy("position", *join_keys)
    )
    return unwrap_rows(
        ordered, **({position_column: col("position")} if position_column else {})
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-")).alias(
        "source_key"
    )


def _with_targets(
    source_weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add the weight integral up to each knot and the target word count. Expects one row per source."""
    weights = col("weights")
    is_valid = (size(weights) > 0) & forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    knots = when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    validated_weights = when(is_valid, knots).otherwise(
        raise_error("Every source needs weights, finite and not negative.")
    )

    def integrate_to_knot(weight: Column, knot: Column) -> Column:
        """Integrate the weights up to ``knot`` using the trapezoidal rule with unit spacing."""
        return (
            aggregate(F.slice(weights, 1, knot + 1), lit(0.0), lambda acc, x: acc + x)
            - (weights[0] + weight) / 2
        )

    sources = source_weights.withColumn("weights", validated_weights).withColumn(
        "areas", transform(weights, integrate_to_knot)
    )
    mean_weight = element_at("areas", -1) / (size(weights) - 1)
    cap = col("source_size") * float(max_epochs)
    # Water-filling: sources reach their caps in this order. Each row computes a rate (words per unit of weight)
    # assuming all earlier sources are capped. No candidate exceeds the true rate and one equals it, so take the max.
    cap_window = Window.orderBy(
        try_divide(cap, mean_weight).asc_nulls_last(), "source_key"
    )
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget * F.sum("source_size").over(full_window) - (
        F.sum(cap).over(cap_window) - cap
    )
    remaining_weight = F.sum(mean_weight).over(full_window) - (
        F.sum(mean_weight).over(cap_window) - mean_weight
    )
    source_rates = sources.withColumn(
        "rate", when(mean_weight > 0, try_divide(remaining_budget, remaining_weight))
    )
    target = least(
        cap, mean_weight * coalesce(F.max("rate").over(full_window), lit(0.0))
    )
    source_start = F.sum("source_size").over(Window.orderBy("source_key")) - col(
        "source_size"
    )
    source_targets = source_rates.withColumns(
        {"target": target, "source_start": source_start}
    )
    return source_targets.select(
        "source_key", "source_size", "source_start", "target", "weights", "areas"
    )


def _training_position(words: Column) -> Column:
    """Return the training position at which the source's cumulative word count reaches ``words`` (inverse CDF)."""
    area = words / col("target") * element_at("areas", -1)
    knot = size(F.filter("areas", lambda knot_area: knot_area < area)) - 1
    remaining_area = area - get("areas", knot)
    weight = get("weights", knot)
    slope = get("weights", knot + 1) - weight
    # Solve weight * x + slope * x^2 / 2 = remaining_area, in a form that stays exact when the slope is zero.
    knot_offset = (
        2
        * remaining_area
        / (
            weight
            + sqrt(greatest(weight * weight + 2 * slope * remaining_area, lit(0.0)))
        )
    )
    return (knot + knot_offset) / (size("weights") - 1)
