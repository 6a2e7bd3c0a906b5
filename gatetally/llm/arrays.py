"""NumPy and Arrow helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# This slice size keeps per-character temporary arrays small enough to mostly fit in the CPU cache.
SLICE_BYTES = 256 * 2**10
SLICE_ROWS = 1024


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths) -> np.ndarray:
    """Return the parent list index for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def to_list_array(values, lengths) -> pa.ListArray:
    """Convert the flat array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack(values: np.ndarray, lengths) -> pa.Array:
    """Serialize the flat array to a binary column, which Spark transfers without per-element overhead."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of :func:`pack` into the flat array and the length of each list."""
    blobs = column.to_pylist()
    values = np.frombuffer(b"".join(blobs), dtype)
    return values, np.fromiter(map(len, blobs), np.int64, len(blobs)) // values.itemsize


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets([len(text.as_buffer()) for text in batch["text"]])
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), SLICE_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows
