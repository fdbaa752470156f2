"""Exact substring deduplication: remove byte strings of a given length that occur in an earlier document.

Suffixes with a common prefix are adjacent in a suffix array. The full array does not fit in one task,
so the suffixes are first partitioned to co-locate equal prefixes:

1. A suffix's *anchor* (its minimizer) is the substring with the lowest hash in its first ``min_length``
   bytes, so equal prefixes have equal anchors. Consecutive suffixes that share an anchor form a *run*.
   A run with a unique anchor can't match anything, so its bytes never need to be shuffled.
2. The remaining runs and their bytes are shuffled by anchor, one subset of the anchors per round. Runs
   with a hot anchor are split into individual suffixes, each partitioned by its full prefix.
3. Each task sorts its suffixes bucket by bucket with a difference cover (``suffix_sort``), and finds
   the earliest document in each group of adjacent suffixes with the same prefix.

Hashes are only used for partitioning. Every match is verified against the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pigeonhole.execution import (
    skew_aware_join,
    salted_join,
    get_shuffle_partitions,
    repartition_if_small,
)
from pigeonhole.llm.arrays import (
    HASH_MULTIPLIER,
    split_batches_by_bytes,
    flatten_binary,
    mix_hash,
    concat_ranges,
    sliding_int_view,
)
from pigeonhole.llm.documents import DOC_KEY, MAX_INT64, key_columns, text_as_utf8
from pigeonhole.llm.spans import SPAN_COLUMNS, merge_spans, remove_spans
from pigeonhole.llm.suffix_sort import SuffixSorter
from pigeonhole.sources.storage import materialize, scratch_tables, short_lived_shuffles

_SPAN_NAMES = [*DOC_KEY, "start", "end"]
_RUN_COLUMNS = f"{SPAN_COLUMNS}, route bigint, bytes binary"
_BATCH_BYTES = 4 << 20
_SUFFIXES_PER_STEP = 1 << 16
_RUNS_PER_CUT = 1 << 15
_SUFFIXES_PER_BUCKET = 1 << 15
_MIN_RUNS_TO_SPLIT = 1 << 11


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 50,
    max_runs_per_anchor: int = 65_536,
    n_rounds: int = 3,
) -> DataFrame:
    """Remove each byte covered by a ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns every input row with the columns added by ``spans.remove_spans``, replacing any of the same
    name. Texts are compared as UTF-8 bytes. Matches are computed on the original input and never cross
    document boundaries. An anchor is hot if its run count exceeds the per-task average or
    ``max_runs_per_anchor``. Raising ``n_rounds`` lowers peak disk usage. Both parameters affect only the
    execution plan, not the result.

    Null, empty and short texts are unchanged, and long texts are not truncated. Repeats within a single
    document are kept. Rows that share an id, including duplicate rows, are not deduplicated against each
    other, and null ids sort last. Empty input gives an empty result.
    """
    if min_length < 8 or n_rounds < 1:
        raise ValueError(
            "min_length must be at least 8 bytes, and n_rounds must be positive."
        )
    spark = docs.sparkSession
    texts = docs.select(*key_columns(), text_as_utf8())
    with short_lived_shuffles(spark), scratch_tables(spark) as write_scratch:
        candidate_runs = write_scratch(
            _runs_with_shared_anchors(repartition_if_small(texts), min_length)
        )
        unsplit_runs = write_scratch(
            texts.join(candidate_runs, DOC_KEY).mapInArrow(
                partial(_extract_runs, length=min_length), _RUN_COLUMNS
            )
        )
        runs_per_task = max(
            unsplit_runs.count() // (n_rounds * get_shuffle_partitions(spark)),
            _MIN_RUNS_TO_SPLIT,
        )
        runs = _split_hot_anchor_runs(
            unsplit_runs,
            min_length,
            min(runs_per_task, max_runs_per_anchor),
            write_scratch,
        )
        duplicate_spans = [runs.where("bytes IS NULL").select(*_SPAN_NAMES)]
        for round_idx in range(n_rounds):
            round_runs = runs.where(pmod("route", lit(n_rounds)) == round_idx)
            sorted_runs = round_runs.repartition("route").sortWithinPartitions(
                "route", "doc_no"
            )
            round_spans = sorted_runs.mapInArrow(
                partial(_find_repeats, length=min_length), SPAN_COLUMNS
            )
            duplicate_spans.append(
                write_scratch(round_spans.hint("rebalance", *DOC_KEY))
            )
        merged_spans = materialize(
            merge_spans(reduce(DataFrame.union, duplicate_spans))
        )
    return remove_spans(docs, merged_spans)


def _runs_with_shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Collect each document's ``runs`` whose anchor occurs more than once, packed as ``start * 2 * length + size``."""
    schema = (
        "doc_no bigint, text_key bigint, run bigint, anchor bigint, is_shared boolean"
    )
    # Salting depends on batch contents, so a retried task must receive its rows in the same order.
    runs = texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
        partial(_list_runs, length=length), schema
    )
    runs_with_counts = runs.withColumn(
        "n_batches", count("*").over(Window.partitionBy("anchor"))
    )
    return (
        runs_with_counts.where("is_shared OR n_batches > 1")
        .groupBy(*DOC_KEY)
        .agg(collect_set("run").alias("runs"))
    )


def _split_hot_anchor_runs(
    runs: DataFrame,
    length: int,
    max_runs: int,
    write_scratch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Split runs with hot anchors into single suffixes to reduce skew, as only equal prefixes must be co-located."""
    hot_anchors = write_scratch(
        runs.groupBy("route")
        .count()
        .where(col("count") > max_runs)
        .select("route")
        .dropna()
    )
    if hot_anchors.isEmpty():
        return runs
    keyed_runs = runs.where("route IS NOT NULL")
    hot_runs = skew_aware_join(keyed_runs, hot_anchors, ["route"], "left_semi")
    # Hot runs tend to be duplicates of a few distinct runs, and only the earliest of each needs splitting.
    run_stats = write_scratch(
        hot_runs.groupBy("bytes").agg(
            F.min("doc_no").alias("first_doc"), count("*").alias("n_runs")
        )
    )
    runs_with_stats = salted_join(hot_runs, run_stats, ["bytes"], n_rows="n_runs")
    duplicates = runs_with_stats.where("doc_no > first_doc").select(
        *_SPAN_NAMES, lit(None), lit(None)
    )
    suffix_offsets = explode(
        sequence(lit(0), col("end") - col("start") - length)
    ).alias("step")
    start = col("start") + col("step")
    prefix = col("bytes").substr(col("step") + 1, lit(length))
    exploded = runs_with_stats.where("doc_no = first_doc").select("*", suffix_offsets)
    suffixes = exploded.select(
        *DOC_KEY, start, start + length, xxhash64(prefix), prefix
    ).toDF(*runs.columns)
    combined = write_scratch(
        suffixes.mapInArrow(partial(map, _combine_duplicate_runs), _RUN_COLUMNS).union(
            duplicates
        )
    )
    return (
        runs.where("route IS NULL")
        .union(combined)
        .unionByName(skew_aware_join(keyed_runs, hot_anchors, ["route"], "left_anti"))
    )


def _anchor_length(length: int) -> int:
    """Return an anchor length long enough to make chance matches rare, yet short enough for many suffixes to share."""
    return max(8, 2 * length // 5)


def _anchor_priority(words: np.ndarray) -> np.ndarray:
    """Compute the hash used to select anchors, stored in the upper 32 bits of each value."""
    return ~words * HASH_MULTIPLIER & np.uint64(0xFFFFFFFF00000000)


def _list_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "utf8", _BATCH_BYTES):
        data, offsets = flatten_binary(batch["utf8"])
        n_suffixes = len(data) - length + 1
        # Start a new run at each document start and where its suffixes become shorter than `length`.
        boundaries = np.union1d(offsets, offsets - length + 1)
        for chunk_start in range(0, n_suffixes, _BATCH_BYTES):
            words = sliding_int_view(data, "<u8")
            chunk_end = min(chunk_start + _BATCH_BYTES, n_suffixes)
            starts, anchors = _choose_anchors(
                words,
                range(chunk_start, chunk_end),
                length - _anchor_length(length) + 1,
                boundaries,
            )
            ends = np.append(starts[1:], chunk_end) + length - 1
            rows = np.searchsorted(offsets, starts, side="right") - 1
            within_doc = ends <= offsets[rows + 1]
            runs = ((starts - offsets[rows]) * 2 * length + ends - starts)[within_doc]
            hashes, is_shared = _salt_repeats(
                _hash_bytes(words, anchors[within_doc], _anchor_length(length))
            )
            columns = [
                *batch.select(DOC_KEY).take(rows[within_doc]).columns,
                runs,
                hashes.view(np.int64),
                is_shared,
            ]
            yield pa.record_batch(columns, [*DOC_KEY, "run", "anchor", "is_shared"])


def _choose_anchors(
    words: np.ndarray, suffixes: range, window_size: int, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of each run and of its anchor, the leftmost minimum hash in the window."""
    starts, anchors = [], []
    for chunk_start in suffixes[::_SUFFIXES_PER_STEP]:
        chunk_end = min(chunk_start + _SUFFIXES_PER_STEP, suffixes.stop)
        window_min = _anchor_priority(words[chunk_start : chunk_end + window_size - 1])
        window_min |= np.arange(len(window_min), dtype=np.uint64)
        width = 1
        while step := min(width, window_size - width):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step
        is_run_start = np.append(True, window_min[1:] != window_min[:-1])
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [chunk_start, chunk_end]))]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        starts.append(run_starts + chunk_start)
        anchors.append(
            window_min[run_starts].astype(np.uint32).astype(np.int64) + chunk_start
        )
    return np.concatenate(starts), np.concatenate(anchors)


def _hash_bytes(words: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    hashes = np.full(len(starts), n_bytes, np.uint64)
    for offset in [*range(0, n_bytes - 8, 8), n_bytes - 8]:
        hashes = mix_hash(hashes, words[starts + offset])
    return hashes


def _salt_repeats(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag anchors that repeat within a batch, and salt all but one occurrence of each.

    Salted occurrences are already known to be shared, so even a hot anchor sends its task one row per batch.
    """
    codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
    indices = np.arange(len(anchors), dtype=np.uint64)
    counts = np.bincount(codes)
    unsalted_idx = np.empty(len(counts), np.uint64)
    unsalted_idx[codes] = indices
    return (
        np.where(
            unsalted_idx[codes] == indices,
            anchors,
            mix_hash(anchors, indices + anchors.sum()),
        ),
        counts[codes] > 1,
    )


def _build_span_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    keys = batch.select(DOC_KEY).take(rows)
    return pa.record_batch(
        [*keys.columns, starts.astype(np.int32), ends.astype(np.int32)], _SPAN_NAMES
    )


def _extract_runs(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract each candidate run's bytes and anchor hash (the ``route`` partition key), skipping duplicate rows."""
    for batch in split_batches_by_bytes(batches, "utf8", _BATCH_BYTES):
        batch = batch.filter(~batch.select(DOC_KEY).to_pandas().duplicated().to_numpy())
        data, offsets = flatten_binary(batch["utf8"])
        data = np.concatenate([data, np.zeros(2 * length, np.uint8)])
        words = sliding_int_view(data, "<u8")
        windows = sliding_window_view(words, length - _anchor_length(length) + 1)
        all_rows = pc.list_parent_indices(batch["runs"]).to_numpy()
        all_runs = batch["runs"].flatten().to_numpy()
        for chunk_start in range(0, len(all_runs), _RUNS_PER_CUT):
            chunk = slice(chunk_start, chunk_start + _RUNS_PER_CUT)
            rows, (starts, sizes) = all_rows[chunk], np.divmod(
                all_runs[chunk], 2 * length
            )
            positions = offsets[rows] + starts
            partition_keys = _hash_bytes(
                words,
                positions + _anchor_priority(windows[positions]).argmin(axis=1),
                _anchor_length(length),
            )
            runs = _build_span_batch(batch, rows, starts, starts + sizes).append_column(
                "route", partition_keys.view(np.int64)
            )
            yield _combine_duplicate_runs(
                runs.append_column("bytes", _substrings(data, positions, sizes))
            )


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    max_size = sizes.max()
    values = sliding_window_view(data, max_size)[starts][
        np.arange(max_size) < sizes[:, None]
    ]
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _distinct_runs(
    texts: pa.Array, doc_no: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct byte strings, each run's dictionary code, and the minimum ``doc_no`` per string."""
    encoded = texts.dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_doc = np.full(len(encoded.dictionary), MAX_INT64)
    np.minimum.at(first_doc, codes, doc_no)
    return encoded.dictionary, codes, first_doc


def _combine_duplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Combine map-side: null out ``route`` and ``bytes`` for runs known to occur in an earlier document."""
    doc_no = runs["doc_no"].to_numpy()
    _, codes, first_doc = _distinct_runs(runs["bytes"], doc_no)
    is_duplicate = pa.array(first_doc[codes] < doc_no)
    masked_columns = [
        pc.if_else(is_duplicate, pa.scalar(None, runs[name].type), runs[name])
        for name in ("route", "bytes")
    ]
    return pa.record_batch(
        [*runs.select(_SPAN_NAMES).columns, *masked_columns], runs.schema.names
    )


def _find_repeats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in the runs, which must be sorted by ``route`` and ``doc_no``."""
    carryover: list[pa.RecordBatch] = []
    for batch in split_batches_by_bytes(batches, "bytes", _BATCH_BYTES):
        block = pa.concat_batches([*carryover, batch])
        yield _find_repeats_in_block(block, length)
        # The last key may continue in the next block, so carry over the first occurrence of each of its runs.
        last_key_runs = block.filter(pc.equal(block["route"], block["route"][-1]))
        carryover = [
            last_key_runs.take(
                pc.index_in(last_key_runs["bytes"].unique(), last_key_runs["bytes"])
            )
        ]


def _find_repeats_in_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    doc_no = block["doc_no"].to_numpy()
    texts, codes, first_doc = _distinct_runs(block["bytes"], doc_no)
    data, offsets = flatten_binary(texts)
    suffix_counts = np.diff(offsets) - length + 1
    min_doc_no = np.repeat(first_doc, np.diff(offsets))
    sorter = SuffixSorter(data)
    for bucket in sorter.buckets(
        concat_ranges(offsets[:-1], suffix_counts), _SUFFIXES_PER_BUCKET
    ):
        group_starts = np.flatnonzero(~sorter.agrees_with_previous(bucket, length))
        min_doc_no[bucket] = np.repeat(
            np.minimum.reduceat(min_doc_no[bucket], group_starts),
            np.diff(group_starts, append=len(bucket)),
        )
    # A run has fewer than `length` suffixes, so its matches always overlap and form a single span.
    suffix_offsets = np.arange(suffix_counts.max())
    is_duplicate = (
        sliding_window_view(min_doc_no, len(suffix_offsets))[offsets[codes]]
        < doc_no[:, None]
    )
    is_duplicate &= suffix_offsets < suffix_counts[codes, None]
    rows = np.flatnonzero(is_duplicate.any(axis=1))
    first_match = is_duplicate[rows].argmax(axis=1)
    last_match = suffix_offsets[-1] - is_duplicate[rows, ::-1].argmax(axis=1)
    starts = block["start"].to_numpy()[rows]
    return _build_span_batch(
        block, rows, starts + first_match, starts + last_match + length
    )
