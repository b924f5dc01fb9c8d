"""Arrow text batches as flat NumPy arrays, for vectorized processing of many documents.

A task processes about `SLICE_BYTES` of text at a time, or a single longer document. Memory usage scales with
the slice size rather than the partition size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hourcast.workers import ship_library

SLICE_BYTES = 2 * 1024 * 1024

# Separator bytes for the two tokenization schemes in use.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their starts and ends in sorted order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_run_start], running_max_end[np.roll(is_run_start, -1)]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_lists(bounds: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack numeric lists into binary values, which Spark transfers without per-element serialization."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack_lists(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_lists` into its bounds and values. Nulls are treated as empty lists."""
    batch = TextBatch.of(column)
    return batch.bounds // np.dtype(dtype).itemsize, np.frombuffer(batch.data, dtype)


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in a contiguous UTF-8 buffer. Nulls are treated as empty strings."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        if not len(column) or data is None:
            return cls(b"", np.zeros(len(column) + 1, np.int64))
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])


class TokenizedBatch:
    """A batch of tokenized texts, where each token is a maximal run of non-separator bytes.

    `starts` and `ends` are byte offsets into `texts.data`. Text `i` contains the tokens from `bounds[i]` to
    `bounds[i + 1]` (exclusive). `lowered` holds every token with its ASCII letters lowercased.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray, separators: bytes):
        self.texts = TextBatch.of(column)
        data = self.texts.data
        is_token_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_token = np.zeros(len(data) + 1, bool)
        continues_token[1:-1] = is_token_byte[1:] & is_token_byte[:-1]
        continues_token[self.texts.bounds] = False
        self.starts = np.flatnonzero(is_token_byte & ~continues_token[:-1])
        self.ends = np.flatnonzero(is_token_byte & ~continues_token[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.texts.bounds)
        self.counts = np.diff(self.bounds)
        token_bytes = data.translate(bytes(range(256)).lower(), separators)
        self.lowered = pack_lists(
            sizes_to_offsets(self.ends - self.starts),
            np.frombuffer(token_bytes, np.uint8),
        )

    def spaced(self, values: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-token values with `padding` zeros after each text; return the array and its text offsets."""
        bounds = sizes_to_offsets(self.counts + padding)
        padded = np.zeros(bounds[-1], values.dtype)
        padded[concat_ranges(bounds[:-1], self.counts)] = values
        return padded, bounds


def split_batch(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about `SLICE_BYTES`."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_indices = np.flatnonzero(run_start_mask(starts // SLICE_BYTES)).tolist()
    return (slice(start, end) for start, end in pairwise([*split_indices, len(texts)]))


def map_texts(
    func: Callable[[pa.Array], pa.StructArray | list[dict]], text: str, schema_ddl: str
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF, returning one `schema_ddl` struct per row."""
    result_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in split_batch(texts)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    ship_library()
    # Mark the UDF as nondeterministic so the optimizer doesn't re-evaluate it for a filter on its result.
    return arrow_udf(process_batch, result_type).asNondeterministic()(
        col(text).cast("string")
    )
