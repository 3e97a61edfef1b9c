"""Helpers for NumPy code that runs inside tasks, on batches sized by Spark."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_COUNT_BYTES = 4


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each row of a list column."""
    return pc.list_value_length(lists).to_numpy()


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1)


def find_indices(
    values: np.ndarray | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array; the inverse of ``flatten_lists`` and ``list_lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values.ravel()
    )


def top_k_per_row(
    scores: np.ndarray, k: int, floor: float = -np.inf
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top k scores above ``floor``.

    Ties are broken by lowest column index. Selected entries of ``scores`` are overwritten in place.
    """

    def iter_row_maxima() -> Iterator[tuple[np.ndarray, ...]]:
        rows = np.arange(len(scores))
        for _ in range(k):
            columns = scores.argmax(axis=1)
            values = scores[rows, columns]
            scores[rows, columns] = -np.inf
            mask = values > floor
            yield rows[mask], columns[mask], values[mask]

    rows, columns, values = map(np.concatenate, zip(*iter_row_maxima(), strict=True))
    return rows, columns, values


def serialize_records(records: np.ndarray) -> bytes:
    """Serialize fixed-width records into a compressed payload for a shuffle.

    Records are transposed into byte planes so that small and repeated values compress well.
    """
    planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return len(records).to_bytes(_COUNT_BYTES) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def deserialize_records(
    payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one or more payloads, returning the concatenated records and the record count per payload."""
    planes = []
    for payload in payloads.to_pylist():
        n_bytes = int.from_bytes(payload[:_COUNT_BYTES]) * dtype.itemsize
        decompressed = pa.decompress(payload[_COUNT_BYTES:], n_bytes, "zstd")
        planes.append(np.frombuffer(decompressed, np.uint8).reshape(dtype.itemsize, -1))
    return np.hstack(planes).T.copy().view(dtype).ravel(), np.array(
        [block.shape[1] for block in planes]
    )
