"""Near-duplicate detection with SimHash (Charikar 2002) and multi-index hashing (Norouzi et al. 2012)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bit_count,
    col,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from pigeonhole.execution import skew_aware_join, salted_join, repartition_if_small
from pigeonhole.llm.components import with_component_min
from pigeonhole.llm.documents import (
    DOC_KEY,
    key_columns,
    deduplicate_by_key,
    unwrap_rows,
    text_as_utf8,
    wrap_rows,
)
from pigeonhole.sources.storage import materialize, scratch_tables

FINGERPRINT_BITS = 64
HASH_SEED = 42
_SHINGLES_PER_CHUNK = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of UTF-8 bytes as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. A bit is set if it is set in
    the XXH64 hash of more than half the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle, and a text with no words hashes to 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return arrow_udf(simhash_batch, "bigint")(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_CHUNK):
        shingles = zip(
            *(
                words[offset : offset + _SHINGLES_PER_CHUNK]
                for offset in range(start, start + width)
            )
        )
        digests = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the
    component), ``kept`` (whether the row is that document) and the ``DOC_KEY`` columns. Other input
    columns are ignored.

    Null and blank texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Rows that share an id are grouped independently by their text, and duplicate rows get the same result.
    ``component_id`` is null only if every id in the component is null. Empty input gives an empty result.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive, and max_distance must not be negative."
        )
    texts = repartition_if_small(docs.select("doc_id", "text"))
    fingerprints = materialize(
        texts.select(
            *key_columns(),
            col("doc_id").cast("bigint"),
            fingerprint(text_as_utf8(), shingle_words).alias("node"),
        )
    )
    doc_struct = struct(*DOC_KEY, "doc_id")
    with scratch_tables(docs.sparkSession) as write_scratch:
        # Collapse identical fingerprints into one node before the pairwise comparison.
        nodes = write_scratch(
            fingerprints.groupBy("node").agg(
                F.min(doc_struct).alias("first"), F.count("*").alias("n_docs")
            )
        )
        components = with_component_min(
            nodes,
            find_close_pairs(nodes.select("node"), max_distance, write_scratch),
            "first",
        )
    return salted_join(
        fingerprints, components.drop("first"), ["node"], n_rows="n_docs"
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("smallest.doc_id").alias("component_id"),
        (doc_struct == col("smallest")).alias("kept"),
        *DOC_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by :func:`find_near_duplicates`."""
    canonical_keys = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .where("kept")
        .select(*DOC_KEY)
    )
    return unwrap_rows(
        deduplicate_by_key(wrap_rows(docs, *key_columns()), DOC_KEY).join(
            canonical_keys, DOC_KEY, "left_semi"
        )
    )


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    write_scratch: Callable[[DataFrame], DataFrame] = materialize,
    max_bucket: int = 4096,
) -> DataFrame:
    """Find all pairs ``(a, b)`` of distinct ``node`` fingerprints within Hamming distance ``max_distance``.

    Each bit segment is the key of one hash table. Two close fingerprints differ by only a few bits in at
    least one segment, so each probes the buckets in a small Hamming ball around its own and verifies the
    candidates on all bits. Hot buckets (more than ``max_bucket`` entries) are not scanned. A probe that
    hits one enumerates flips of the remaining bits instead, so the work per fingerprint is bounded
    regardless of how many neighbours it has. A pair may be returned more than once.
    """
    segments = _plan_segments(max_distance)
    masks = explode(
        array(*[lit(_bit_mask(bits)).cast("bigint") for bits, _ in segments])
    ).alias("segment")
    entries = fingerprints.select(col("node").alias("b"), masks).withColumn(
        "bucket", expr("b & segment")
    )
    bucket_key = ["segment", "bucket"]
    hot_buckets = write_scratch(
        entries.groupBy(*bucket_key)
        .count()
        .where(col("count") > max_bucket)
        .select(*bucket_key)
    )

    probe_masks = [
        (_bit_mask(bits), flip)
        for bits, radius in segments
        for flip in _hamming_ball_masks(bits, radius)
    ]
    all_probes = fingerprints.select(
        col("node").alias("a"),
        inline(_pair_array_literal(probe_masks)).alias("segment", "flip"),
    )
    # Probe only from the higher bucket to the lower, so each pair of buckets is compared once.
    probes = all_probes.withColumn("bucket", expr("(a ^ flip) & segment")).where(
        "bucket <= (a & segment)"
    )
    non_hot_entries = skew_aware_join(entries, hot_buckets, bucket_key, "left_anti")
    is_close = expr("flip != 0 OR b < a") & (bit_count(expr("a ^ b")) <= max_distance)
    pairs = probes.join(non_hot_entries, bucket_key).where(is_close).select("a", "b")
    if hot_buckets.isEmpty():
        return pairs

    hot_probes = skew_aware_join(probes, hot_buckets, bucket_key)
    full_flip_masks = F.filter(
        lit(
            np.array(
                _hamming_ball_masks(range(FINGERPRINT_BITS), max_distance)[1:], np.int64
            )
        ),
        lambda mask: mask.bitwiseAND(col("segment")) == col("flip"),
    )
    candidates = hot_probes.select("a", explode(full_flip_masks).alias("flips")).select(
        "a", expr("a ^ flips").alias("b")
    )
    return pairs.unionByName(
        candidates.join(fingerprints.select(col("node").alias("b")), "b", "left_semi")
    )


def _plan_segments(max_distance: int) -> list[tuple[range, int]]:
    """Return each segment's bit positions and search radius. A pair outside all radii exceeds ``max_distance``."""
    n_segments = max_distance // 2 + 1
    radius, remainder = divmod(max_distance, n_segments)
    return [
        (
            range(
                i * FINGERPRINT_BITS // n_segments,
                (i + 1) * FINGERPRINT_BITS // n_segments,
            ),
            radius - (i > remainder),
        )
        for i in range(n_segments)
    ]


def _bit_mask(bits: Sequence[int]) -> int:
    return int.from_bytes(
        sum(1 << bit for bit in bits).to_bytes(FINGERPRINT_BITS // 8), signed=True
    )


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of the given bits, starting with the zero mask."""
    return [
        _bit_mask(flipped)
        for count in range(radius + 1)
        for flipped in combinations(bits, count)
    ]


def _pair_array_literal(values: Sequence[tuple[int, int]]) -> Column:
    return arrays_zip(*[lit(np.array(column, np.int64)) for column in zip(*values)])
