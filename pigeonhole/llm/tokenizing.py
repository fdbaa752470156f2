"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer

from pigeonhole.execution import MAX_BROADCAST_BYTES, share, repartition_if_small
from pigeonhole.llm.arrays import split_batches_by_bytes, flatten_binary
from pigeonhole.llm.documents import text_as_utf8

ID_TYPE = np.dtype("<u4")
_BATCH_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_CACHE_BYTES = 128 << 20
# Memory overhead per cache entry, excluding the word and its token ids.
_BYTES_PER_ENTRY = 120
_SPACING_PROBE = " One  two,\tthree's\n\n4 2 é\r\nfive.\x0b\x0csix "


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR to it."
        )
    return os.path.join(directory, file_name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into chunks of ``max_length``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (packed little-endian uint32). ``tokenizer_file`` is a ``tokenizers`` JSON file
    and only needs to be readable on the driver. If ``position`` is given, it is evaluated per document
    and added to each chunk as a ``position`` column.

    A null or empty text gives one chunk containing only ``end_id``, and long texts are not truncated.
    Every row is treated as a document, including duplicates and rows with a null id. Other input columns
    are ignored. Empty input gives an empty result.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if len(tokenizer_json) > MAX_BROADCAST_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every task.")
    encoder = share(docs.sparkSession, _Encoder(tokenizer_json))
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()
    bytes_per_chunk = max_length * ID_TYPE.itemsize
    position_columns = [] if position is None else [position.alias("position")]
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), *position_columns, text_as_utf8())
    )
    passthrough_columns = texts.columns[:-1]

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "utf8", _BATCH_BYTES):
            rows, chunk_indices, chunks = [], [], []
            for row, ids in enumerate(
                text_ids + eos_bytes for text_ids in encoder.value.encode(batch["utf8"])
            ):
                for offset in range(0, len(ids), bytes_per_chunk):
                    rows.append(row)
                    chunk_indices.append(offset // bytes_per_chunk)
                    chunks.append(ids[offset : offset + bytes_per_chunk])
            chunk_columns = {
                "piece": pa.array(chunk_indices, pa.int32()),
                "ids": pa.array(chunks, pa.binary()),
            }
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in passthrough_columns}
                | chunk_columns
            )
        # Release unused Arrow memory, since the Python worker is reused by later jobs.
        pa.default_memory_pool().release_unused()

    chunks = texts.mapInArrow(
        tokenize_batches,
        texts.schema[:-1].toNullable().add("piece", "integer").add("ids", "binary"),
    )
    start = col("piece").cast("bigint") * max_length
    length = (octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    return chunks.select(
        *passthrough_columns,
        "piece",
        start.alias("start"),
        length.alias("length"),
        "ids",
    )


class _Encoder:
    """A tokenizer wrapper that is loaded once per Python worker.

    If the tokenizer discards whitespace, a text's token ids are the concatenation of its words' ids. In
    that case ids are cached per word, which is several times faster and gives identical output.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._known: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        has_whitespace_tokens = any(
            token.content.split() != [token.content] for token in added_tokens
        )
        probe = _SPACING_PROBE.encode()
        return not has_whitespace_tokens and self._by_word(pa.array([probe])) == [
            self._whole(probe)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids for each text in a binary array."""
        return (
            self._by_word(texts)
            if self._ignores_spacing
            else list(map(self._whole, texts.to_pylist()))
        )

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        if self._cached_bytes > _CACHE_BYTES:
            self._known, self._cached_bytes = {}, 0
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.large_string(), safe=False)
        )
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_per_word = list(map(self._known.get, distinct_words))
        for cache_misses in batched(
            (i for i, ids in enumerate(ids_per_word) if ids is None), _WORDS_PER_CALL
        ):
            for i, ids in zip(
                cache_misses, self._learn([distinct_words[i] for i in cache_misses])
            ):
                ids_per_word[i] = ids
        ids, word_starts = flatten_binary(
            pa.array(ids_per_word, pa.large_binary()).take(words.indices)
        )
        return [
            ids[start:end].tobytes()
            for start, end in pairwise(word_starts[word_lists.offsets.to_numpy()])
        ]

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words in one call, which halves the cost, then split the ids at the spaces and cache them."""
        joined = b" ".join(words).decode(errors="replace")
        encoding = self._tokenizer.encode(joined, add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        space_offsets = np.flatnonzero(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        boundaries = (
            np.searchsorted([start for start, _ in encoding.offsets], space_offsets)
            * ID_TYPE.itemsize
        )
        ids_per_word = [
            ids[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(ids)])
        ]
        self._known.update(zip(words, ids_per_word))
        self._cached_bytes += len(joined) + len(ids) + _BYTES_PER_ENTRY * len(words)
        return ids_per_word
