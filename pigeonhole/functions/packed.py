"""Records of NumPy arrays packed into single Spark rows for storage and shuffles, plus helpers for sorted arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")
_TYPE_BYTES = 8


@dataclass(frozen=True)
class PackedArrays:
    """A record of arrays. Each field is serialized to a binary column as a dtype header followed by the data."""

    @classmethod
    def names(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def schema(cls) -> str:
        return ", ".join(f"`{name}` binary" for name in cls.names())

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Iterator[Self]:
        """Deserialize one record from each row of the batch."""
        for row in range(len(batch)):
            yield cls(
                *(
                    _deserialize_array(batch[name][row].as_buffer())
                    for name in cls.names()
                )
            )

    @classmethod
    def concat(cls, records: Sequence[Self]) -> Self:
        return cls(
            *(
                np.concatenate([getattr(record, name) for record in records])
                for name in cls.names()
            )
        )

    def columns(self) -> dict[str, pa.Array]:
        """Serialize this record to single-row Arrow columns."""
        return {
            name: pa.array([_serialize_array(getattr(self, name))], pa.binary())
            for name in self.names()
        }


def _serialize_array(array: np.ndarray) -> bytes:
    return b"".join(
        [array.dtype.str.ljust(_TYPE_BYTES).encode(), np.ascontiguousarray(array).data]
    )


def _deserialize_array(buffer: pa.Buffer) -> np.ndarray:
    dtype = buffer[:_TYPE_BYTES].to_pybytes().decode().rstrip()
    return np.require(
        np.frombuffer(buffer, dtype, offset=_TYPE_BYTES), requirements=["ALIGNED"]
    )


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into batches, yielding each once its total size reaches or exceeds ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], lengths.cumsum()])


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def segmented_cumsum(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute integer cumulative sums that reset at each start index. Exact as long as each sum fits in 64 bits."""
    sums = counts.cumsum()
    return sums - (sums[starts] - counts[starts]).repeat(
        np.diff(starts, append=len(counts))
    )
